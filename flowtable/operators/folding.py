"""Ordered per-key folds with a state update function that need not be associative."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.operators.ordering import sort_rows


class Fold(NamedTuple):
    """An initial state, a ``(state, value) -> state`` update function, and the SQL type of the state.

    Updates are sequential, so a single task processes all values of a key. The optional ``shorten`` function must
    compact any run of values into a shorter one with the same effect on every state. If provided, it first runs in
    parallel across all tasks, so a hot key does not become a bottleneck.
    """

    initial: Any
    rule: Callable[[Any, Any], Any]
    state_type: str
    shorten: Callable[[list], list] | None = None


def _compact_balance_changes(changes: list[int]) -> list[int]:
    min_prefix_sum = min(accumulate(changes, initial=0))
    return [min_prefix_sum, sum(changes) - min_prefix_sum]


NON_NEGATIVE_BALANCE = Fold(
    0,
    lambda balance, change: max(0, balance + change),
    "bigint",
    _compact_balance_changes,
)
"""A running balance that is floored at zero after each change."""


def fold_in_order(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    fold: Fold,
    previous_state_df: DataFrame | None = None,
) -> DataFrame:
    """Fold each key's non-null values by ascending ``order``, returning its final ``state`` and value count ``n``.

    Pass an earlier result as ``previous_state_df`` to resume from it. Null keys form their own group.
    """
    values = F.array_compact(F.array(value))
    runs_df = df.select(
        F.col(key).alias("key"),
        F.struct(*order).alias("place"),
        values.alias("values"),
        F.size(values).cast("long").alias("n"),
    )
    if fold.shorten:
        runs_df = sort_rows(runs_df, "key", "place").mapInArrow(
            _make_batch_compactor(fold), runs_df.schema
        )
    runs_df = runs_df.withColumn("state", F.lit(None).cast(fold.state_type))
    if previous_state_df is not None:
        # A previous state row has a null "place", so it sorts before all values of its key.
        runs_df = runs_df.unionByName(
            previous_state_df.withColumnRenamed(key, "key"), allowMissingColumns=True
        )
    sorted_df = (
        runs_df.repartition("key")
        .sortWithinPartitions("key", "place")
        .select("key", "state", "n", "values")
    )
    return sorted_df.mapInArrow(
        _folder(fold), sorted_df.drop("values").schema
    ).withColumnRenamed("key", key)


_BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _make_batch_compactor(fold: Fold) -> _BatchFunction:
    def compact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, _, runs = zip(*_iter_key_runs(batch))
            columns = [
                batch["key"].take(starts),
                batch["place"].take(starts),
                list(map(fold.shorten, runs)),
            ]
            yield pa.record_batch([*columns, list(map(len, runs))], schema=batch.schema)

    return compact_batches


def _folder(fold: Fold) -> _BatchFunction:
    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for batch in batches:
            schema = batch.drop_columns("values").schema
            cumulative_counts = [0, *accumulate(batch["n"].to_pylist())]
            runs = list(_iter_key_runs(batch))
            for (start, key, values), end in zip(
                runs, [*(start for start, _, _ in runs[1:]), len(batch)]
            ):
                if not results or results[-1]["key"] != key:
                    state = (
                        fold.initial
                        if batch["values"][start].is_valid
                        else batch["state"][start].as_py()
                    )
                    results.append({"key": key, "state": state, "n": 0})
                results[-1]["state"] = reduce(fold.rule, values, results[-1]["state"])
                results[-1]["n"] += cumulative_counts[end] - cumulative_counts[start]
            # Buffer the last key, since it may continue in the next batch.
            yield pa.RecordBatch.from_pylist(results[:-1], schema)
            results = results[-1:]
        if results:
            yield pa.RecordBatch.from_pylist(results, schema)

    return fold_batches


def _iter_key_runs(batch: pa.RecordBatch) -> Iterator[tuple[int, Any, list]]:
    """Yield the start index, key and flattened values for each run of consecutive equal keys."""
    values = batch["values"].flatten().to_pylist()
    start = 0
    offsets = [0, *accumulate(batch["values"].value_lengths().fill_null(0).to_pylist())]
    for key, run in groupby(batch["key"].to_pylist()):
        end = start + len(list(run))
        yield start, key, values[offsets[start] : offsets[end]]
        start = end
