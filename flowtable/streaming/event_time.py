"""Event-time windows and late data handling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowtable.functions.clock import (
    from_instant,
    to_interval,
    to_interval_string,
    to_instant,
)
from flowtable.operators.grouping import count_by
from flowtable.operators.joins import lookup_join
from flowtable.operators.windows import assign_windows, interval_start, get_pane_length
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.deliveries import MicroBatchStore
from flowtable.streaming.sinks import SnapshotTable, publish_snapshot

_EVENT_TIMESTAMP_COLUMN = "_event_instant"


def with_event_watermark(stream: DataFrame, lateness: timedelta) -> DataFrame:
    """Add an event-time watermark for :func:`count_in_windows`, dropping rows with a null ``event_time``.

    A window closes and its state is evicted once the maximum event time is ``lateness`` past its end.
    Call this before splitting or filtering rows, so that every row can advance the watermark.
    """
    events = stream.filter(F.col("event_time").isNotNull()).withColumn(
        _EVENT_TIMESTAMP_COLUMN, to_instant("event_time")
    )
    return events.withWatermark(_EVENT_TIMESTAMP_COLUMN, to_interval_string(lateness))


def count_in_windows(
    watermarked: DataFrame, length: timedelta, slide: timedelta, keys: Sequence[str]
) -> DataFrame:
    """Count rows as ``n`` per epoch-aligned window (``window_start``, ``window_end``) and key."""
    window = F.window(
        _EVENT_TIMESTAMP_COLUMN, to_interval_string(length), to_interval_string(slide)
    )
    counts = watermarked.groupBy(window, *keys).agg(F.count("*").alias("n"))
    return counts.select(
        from_instant("window.start").alias("window_start"),
        from_instant("window.end").alias("window_end"),
        *keys,
        "n"
    )


def publish_window_counts(
    stream: DataFrame,
    run: Run,
    length: timedelta,
    slide: timedelta,
    keys: Sequence[str],
) -> StreamingJob:
    """Publish counts for all ``event_time`` windows after each micro-batch, so late rows are always included.

    State can never be evicted, so it holds one count per pane and key instead of one per window.
    """

    def merge_panes(pane_counts: DataFrame) -> DataFrame:
        windowed = assign_windows(pane_counts, "pane_start", length, slide)
        return windowed.groupBy("window_start", "window_end", *keys).agg(
            F.sum("n").alias("n")
        )

    with_panes = stream.withColumn(
        "pane_start", interval_start("event_time", get_pane_length(length, slide))
    )
    return publish_snapshot(count_by(with_panes, "pane_start", *keys), run, merge_panes)


def separate_late_rows(
    stream: DataFrame, run: Run, lateness: timedelta, period: timedelta
) -> StreamingJob:
    """Add a ``cutoff`` and a ``status`` to every row, and write the output partitioned by status.

    The cutoff is the maximum ``event_time`` of all earlier ``arrival_time`` periods, minus ``lateness``. A row is
    'dropped' if its event time is at or before the cutoff, 'no_time' if it is null, and otherwise 'kept'. A watermark
    would silently discard late rows and advance after every micro-batch. This cutoff advances only between periods,
    so results for an ordered stream do not depend on micro-batch boundaries. The state is one row per period.
    """
    spark = stream.sparkSession
    max_event_times = SnapshotTable(spark, run.path("clock"))
    output = MicroBatchStore(spark, run.path("output"))
    schema = (
        StructType([*stream.schema])
        .add("cutoff", "timestamp_ntz")
        .add("status", "string")
    )
    earlier_periods = Window.orderBy("_period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = F.max("event_time").over(earlier_periods) - to_interval(lateness)
    status = (
        F.when(F.col("event_time").isNull(), "no_time")
        .when(F.col("event_time") <= F.col("cutoff"), "dropped")
        .otherwise("kept")
    )

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        event_times = df.select("_period", "event_time")
        if micro_batch_id > 0:
            event_times = event_times.unionByName(
                max_event_times.read(before=micro_batch_id)
            )
        max_event_times.replace(
            event_times.groupBy("_period").agg(F.max("event_time").alias("event_time")),
            micro_batch_id,
        )
        cutoffs = max_event_times.read(before=micro_batch_id + 1).select(
            "_period", cutoff.alias("cutoff")
        )
        classified = lookup_join(df, cutoffs, ["_period"]).withColumn("status", status)
        output.write(
            classified.select(*schema.names), micro_batch_id, partition_by=["status"]
        )

    def read_result() -> DataFrame:
        return output.read(output.finished(), schema).select(*schema.names)

    return run.for_each_delivery(
        stream.withColumn("_period", interval_start("arrival_time", period)),
        process_micro_batch,
        read_result,
    )
