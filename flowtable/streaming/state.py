"""Keyed state that persists for the lifetime of a stream.

``applyInPandasWithState`` sends all rows for a key to one Python call, so a hot key causes a straggler task.
This module stores state in a table and pre-aggregates each micro-batch across all tasks before merging it in.
Each micro-batch shuffles and writes state only for the keys it contains.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtable.operators.folding import Fold, fold_in_order
from flowtable.operators.grouping import count_by
from flowtable.plans.workspace import materialize, temporary_folder
from flowtable.streaming.batches import assign_batches
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.deliveries import MicroBatchStore
from flowtable.streaming.sinks import UpsertTable

State = Mapping[str, Column]
StateUpdateFunction = Callable[[Column, State], State]


def update_state_by_key(
    stream: DataFrame,
    run: Run,
    key: str,
    value: str,
    rule: StateUpdateFunction,
    initial: State,
    keep_if: Column | bool = True,
    visit_idle_keys: bool = False,
) -> StreamingJob:
    """Update the state of each key in a micro-batch to ``rule(new_values, old_state)``.

    ``rule`` must read the new values through aggregate functions that ignore nulls::

        lambda values, old: {"peak": F.greatest(old["peak"], F.max(values))}

    The aggregates can be wrapped in any expression, including a ``pandas_udf``. New keys start from ``initial``,
    and keys whose new state fails ``keep_if`` are evicted. To decay or expire idle keys, set ``visit_idle_keys``,
    which applies ``rule`` to every stored key at the cost of processing the full state in each micro-batch.
    """
    states = UpsertTable(stream.sparkSession, run.path("output"), [key])

    def get_stored_or_initial(name: str) -> Column:
        return F.when(
            F.count("_stored") > 0, F.first(name, ignorenulls=True)
        ).otherwise(initial[name])

    def apply_state_update(
        rows: DataFrame, state_df: DataFrame | None, number: int
    ) -> None:
        old_state = initial
        if state_df is not None:
            rows = rows.unionByName(
                state_df.withColumn("_stored", F.lit(True)), allowMissingColumns=True
            )
            old_state = {name: get_stored_or_initial(name) for name in initial}
        new_state = rule(F.col("_value"), old_state)
        updated_df = rows.groupBy(key).agg(
            *(new_state[name].alias(name) for name in initial)
        )
        if state_df is not None:
            # Cast back to the stored schema: arithmetic widens decimals, and a table's files must have matching types.
            updated_df = updated_df.select(
                *(F.col(field.name).cast(field.dataType) for field in state_df.schema)
            )
        states.upsert(updated_df, number, remove_if=~F.lit(keep_if).eqNullSafe(True))

    def process_micro_batch(rows: DataFrame, number: int) -> None:
        if visit_idle_keys and number > 0:
            apply_state_update(rows, states.read(before=number), number)
        else:
            with _with_matching_state(rows, states, key, number) as (rows, state_df):
                apply_state_update(rows, state_df, number)

    return run.for_each_delivery(
        stream.select(key, F.col(value).alias("_value")),
        process_micro_batch,
        states.read,
    )


def fold_state_by_key(
    stream: DataFrame, run: Run, key: str, value: str, order: Sequence[str], fold: Fold
) -> StreamingJob:
    """Fold each key's non-null values into its ``state`` with a binary function, and count them in ``n``.

    Micro-batches are processed in arrival order, and values within each by ascending ``order``. State never expires.
    """
    states = UpsertTable(stream.sparkSession, run.path("output"), [key])

    def process_micro_batch(rows: DataFrame, number: int) -> None:
        with _with_matching_state(rows, states, key, number) as (rows, state_df):
            states.upsert(
                fold_in_order(rows, key, value, order, fold, state_df), number
            )

    return run.for_each_delivery(
        stream.select(*dict.fromkeys([key, value, *order])),
        process_micro_batch,
        states.read,
    )


def count_across_batches(
    stream: DataFrame, run: Run, length: timedelta, key: str
) -> StreamingJob:
    """Maintain a running row count per key across batch intervals.

    The job's result is the full history: each key's ``running_total`` after every interval in which it occurs.
    Use :func:`read_current_counts` for only the latest totals. A late row whose key has already advanced to a later
    interval is counted in that interval, so a key's running total never decreases.
    """
    history = MicroBatchStore(stream.sparkSession, run.path("history"))
    totals = _open_totals_table(stream.sparkSession, run, key)

    def process_micro_batch(rows: DataFrame, number: int) -> None:
        with _with_matching_state(
            count_by(rows, key, "batch_start"), totals, key, number
        ) as (counts_df, state_df):
            counts_df = counts_df.withColumn("_is_new", F.lit(True))
            if state_df is not None:
                previous_totals = state_df.withColumnRenamed("running_total", "n")
                counts_df = counts_df.unionByName(
                    previous_totals.withColumn("_is_new", F.lit(False))
                )
            written_df = history.read(
                [history.write(_compute_running_totals(counts_df, key), number)]
            )
        totals.upsert(
            written_df.where("_is_last").select(key, "batch_start", "running_total"),
            number,
        )

    def read_history() -> DataFrame:
        # An interval has multiple totals only if it spans micro-batches, so deduplicate only the boundary rows.
        rows = history.read(history.finished())
        is_boundary = F.col("_is_last") | F.col("_carries_on")
        boundary_totals = (
            rows.where(is_boundary)
            .groupBy("batch_start", key)
            .agg(F.max("running_total").alias("running_total"))
        )
        return boundary_totals.union(
            rows.where(~is_boundary).select(*boundary_totals.columns)
        )

    return run.for_each_delivery(
        assign_batches(stream.select("arrival_time", key), length),
        process_micro_batch,
        read_history,
    )


def read_current_counts(spark: SparkSession, run: Run, key: str) -> DataFrame:
    """Read each key's ``running_total`` and latest ``batch_start``, even while :func:`count_across_batches` runs."""
    return _open_totals_table(spark, run, key).read()


@contextmanager
def _with_matching_state(
    rows: DataFrame, states: UpsertTable, key: str, number: int
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield a micro-batch's rows and the stored state for their keys (None for the first micro-batch).

    The rows are temporarily materialized so they are computed once and Spark can tell whether to broadcast their keys.
    """
    if number == 0:
        yield rows, None
        return
    with temporary_folder(rows.sparkSession, "delivery") as folder:
        materialized_df = materialize(rows, folder)
        yield materialized_df, states.read(
            before=number, keys=materialized_df.select(key).distinct()
        )


def _open_totals_table(spark: SparkSession, run: Run, key: str) -> UpsertTable:
    return UpsertTable(spark, run.path("totals"), [key])


def _compute_running_totals(counts_df: DataFrame, key: str) -> DataFrame:
    """Compute the running total after each new count. Counts are pre-aggregated, so a hot key has one per interval."""
    key_window = Window.partitionBy(key).orderBy("_is_new", "batch_start")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_df = counts_df.withColumns(
        {
            "running_total": F.sum("n").over(cumulative_window),
            "_reached": F.max(F.when(~F.col("_is_new"), F.col("batch_start"))).over(
                cumulative_window
            ),
            "_is_last": F.lead("n").over(key_window).isNull(),
        }
    )
    effective_start = F.greatest("batch_start", "_reached")
    is_continuation = effective_start.eqNullSafe(F.col("_reached"))
    return totals_df.where("_is_new").select(
        effective_start.alias("batch_start"),
        key,
        "running_total",
        "_is_last",
        is_continuation.alias("_carries_on"),
    )
