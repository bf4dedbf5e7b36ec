"""Operations on each batch of a stream, and on sliding windows of batches.

A batch is an epoch-aligned interval of ``arrival_time``. A micro-batch may contain thousands of batches, or only part
of one. All batches in a micro-batch are therefore processed together, keyed by ``batch_start``, and the results from
its earliest batch onward are recomputed and replaced. In a live stream, this covers the new batches plus the one
that was still open. Out-of-order micro-batches cost more to process but still give exact results, and no rows are
dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.clock import to_micros
from flowtable.functions.columns import ColumnOrName, as_column
from flowtable.operators.grouping import (
    collect_sides,
    paginate_sides,
    union_tagged_sides,
)
from flowtable.operators.joins import join_by_key
from flowtable.operators.reducing import ArrayReducer, reduce_by_key
from flowtable.operators.windows import assign_windows, interval_start, get_pane_length
from flowtable.plans.reuse import cached
from flowtable.plans.sizing import task_count
from flowtable.plans.workspace import checkpoint
from flowtable.streaming.control import Operation, Run, StreamingJob, unchanged
from flowtable.streaming.joins import union_join_sides, unpack_side
from flowtable.streaming.timelines import (
    MIN_TIME,
    IntervalTable,
    TieredTimeTable,
    compute_time_range,
)


class Measure(NamedTuple):
    """An aggregate that can merge its own partial results, such as ``Measure(F.max, "price")``.

    A mean is not mergeable; use a sum and a count instead.
    """

    reduce: Callable[[Column], Column]
    of: ColumnOrName

    @classmethod
    def row_count(cls) -> "Measure":
        """Count rows as a sum of ones, because ``count`` cannot merge partial counts."""
        return cls(F.sum, F.lit(1))


def assign_batches(stream: DataFrame, length: timedelta) -> DataFrame:
    """Replace ``arrival_time`` with ``batch_start``."""
    other_columns = [column for column in stream.columns if column != "arrival_time"]
    return stream.select(
        interval_start("arrival_time", length).alias("batch_start"), *other_columns
    )


def transform_batches(
    stream: DataFrame,
    run: Run,
    length: timedelta,
    operation: Operation,
    summarise: Operation = unchanged,
) -> StreamingJob:
    """Apply any DataFrame operation, such as a ranking, to every batch.

    ``operation`` receives all rows of several batches at once. It must treat ``batch_start`` as a key and return it.
    Micro-batches are persisted so that an open batch can be completed later. ``summarise`` can pre-aggregate each
    micro-batch, in which case ``operation`` receives the union of the partial results.
    """
    return _aggregate_and_finalize(
        assign_batches(stream, length),
        run,
        summarise,
        operation,
        "batch_start",
        timedelta(0),
    )


def reduce_batches(
    stream: DataFrame,
    run: Run,
    length: timedelta,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
) -> StreamingJob:
    """Aggregate the measures by batch and key. No state carries over between batches.

    Measures are mergeable, so an open batch is updated from its published rows without storing additional state.
    """
    results = IntervalTable(stream.sparkSession, run.path("output"), "batch_start")
    batch_keys = ["batch_start", *keys]

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id == 0:
            results.replace_from(
                MIN_TIME, _aggregate_measures(df, batch_keys, measures), micro_batch_id
            )
            return
        with cached(_aggregate_measures(df, batch_keys, measures)) as updates:
            if time_range := compute_time_range(updates, "batch_start"):
                published = results.read(since=time_range.first, before=micro_batch_id)
                # Each sum widens decimal precision, so cast back to keep the schema consistent across files.
                cast_columns = [
                    F.col(field.name).cast(field.dataType) for field in updates.schema
                ]
                merged = _aggregate_measures(
                    updates.unionByName(published), batch_keys, measures
                ).select(*cast_columns)
                results.replace_from(time_range.first, merged, micro_batch_id)

    return run.for_each_delivery(
        assign_batches(_select_measure_inputs(stream, keys, measures), length),
        process_micro_batch,
        results.read,
    )


def reduce_windows(
    stream: DataFrame,
    run: Run,
    length: timedelta,
    slide: timedelta,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
) -> StreamingJob:
    """Aggregate the measures by sliding window and key, including partial windows.

    The aggregation is incremental and needs no inverse function. Each row is aggregated once, into a batch that
    spans one window pane, and only those partial aggregates are merged.
    """

    def aggregate_batches(df: DataFrame) -> DataFrame:
        return _aggregate_measures(df, ["batch_start", *keys], measures)

    def merge_panes(partials: DataFrame) -> DataFrame:
        if keys:
            # Even a hot key has only one aggregate per batch, so it is cheaper to shuffle before window expansion.
            partials = partials.repartition(
                task_count(partials, growth=length / slide), *keys
            )
        windowed = assign_windows(partials, "batch_start", length, slide)
        return _aggregate_measures(
            windowed, ["window_start", "window_end", *keys], measures
        )

    return _aggregate_windows(
        _select_measure_inputs(stream, keys, measures),
        run,
        length,
        slide,
        aggregate_batches,
        merge_panes,
    )


def transform_windows(
    stream: DataFrame,
    run: Run,
    length: timedelta,
    slide: timedelta,
    operation: Operation,
    summarise: Operation = unchanged,
) -> StreamingJob:
    """Like :func:`transform_batches`, but for sliding windows.

    ``summarise`` is still keyed by ``batch_start``. ``operation`` receives each resulting row once per window that
    contains it, keyed by ``window_start`` and ``window_end``.
    """

    def apply_to_windows(partials: DataFrame) -> DataFrame:
        return operation(assign_windows(partials, "batch_start", length, slide))

    return _aggregate_windows(stream, run, length, slide, summarise, apply_to_windows)


def reduce_windows_with_reducer(
    stream: DataFrame,
    run: Run,
    length: timedelta,
    slide: timedelta,
    keys: Sequence[str],
    value: str,
    rule: ArrayReducer,
) -> StreamingJob:
    """Like :func:`reduce_windows`, but for a custom reducer with no built-in Spark aggregate; see ``reduce_by_key``.

    When ``slide`` equals ``length`` (tumbling windows), each batch is reduced independently.
    """

    def reduce_by(*time_columns: str) -> Operation:
        return lambda df: reduce_by_key(
            df, [*time_columns, *keys], value, {value: rule}
        )

    return transform_windows(
        stream,
        run,
        length,
        slide,
        reduce_by("window_start", "window_end"),
        reduce_by("batch_start"),
    )


def join_batches(
    left: DataFrame, right: DataFrame, run: Run, length: timedelta, key: str
) -> StreamingJob:
    """Inner join two streams on ``key`` within each batch. Their other columns must have distinct names."""
    join_keys = ["batch_start", key]

    def join_sides(df: DataFrame) -> DataFrame:
        return join_by_key(
            unpack_side(df, "left", *join_keys),
            unpack_side(df, "right", *join_keys),
            join_keys,
        )

    return transform_batches(
        union_join_sides(left, right, key), run, length, join_sides
    )


def cogroup_batches(
    streams: Mapping[str, DataFrame],
    run: Run,
    length: timedelta,
    key: str,
    page_size: int | None = None,
) -> StreamingJob:
    """Cogroup by batch and key, producing one ascending array per stream, named as in ``streams``.

    Each stream must have ``arrival_time``, the key and one value column. With ``page_size``, the arrays are paginated
    into rows of that many values, numbered by ``page_no``, so no task or row has to hold all values for a key.
    """

    def collect_values(tagged_df: DataFrame) -> DataFrame:
        if page_size is None:
            return collect_sides(tagged_df, ["batch_start", key], list(streams))
        # Unlike a scratch table, a checkpoint is cleaned up while the stream is still running.
        return paginate_sides(
            tagged_df, ["batch_start", key], list(streams), page_size, store=checkpoint
        )

    return transform_batches(
        union_tagged_sides(["arrival_time", key], streams), run, length, collect_values
    )


def _select_measure_inputs(
    stream: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    inputs = [as_column(measure.of).alias(name) for name, measure in measures.items()]
    return stream.select("arrival_time", *keys, *inputs)


def _aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(measure.reduce(F.col(name)).alias(name) for name, measure in measures.items())
    )


def _aggregate_windows(
    stream: DataFrame,
    run: Run,
    length: timedelta,
    slide: timedelta,
    summarise: Operation,
    finalize: Operation,
) -> StreamingJob:
    pane_length = get_pane_length(length, slide)
    return _aggregate_and_finalize(
        assign_batches(stream, pane_length),
        run,
        summarise,
        finalize,
        "window_start",
        length - pane_length,
    )


def _aggregate_and_finalize(
    batches: DataFrame,
    run: Run,
    summarise: Operation,
    finalize: Operation,
    time_column: str,
    lookahead: timedelta,
) -> StreamingJob:
    """Store partial results and finalize them. A result uses batches up to ``lookahead`` after its ``time_column``."""
    summaries = TieredTimeTable(
        batches.sparkSession, run.path("summaries"), "batch_start"
    )
    results = IntervalTable(batches.sparkSession, run.path("output"), time_column)

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        summary = summarise(df)
        if time_range := summaries.add(summary, micro_batch_id):
            start = time_range.first - to_micros(lookahead)
            results.replace_from(
                start,
                finalize(summaries.read(since=start, before=micro_batch_id + 1)),
                micro_batch_id,
            )
        elif micro_batch_id == 0:
            results.replace_from(MIN_TIME, finalize(summary), micro_batch_id)

    return run.for_each_delivery(batches, process_micro_batch, results.read)
