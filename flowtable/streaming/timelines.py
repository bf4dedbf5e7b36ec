"""Persistent tables that are written and read by time range.

Timestamps are passed as epoch microseconds. Each micro-batch records its time range as metadata for data skipping,
so even a job that has run for months opens only the few micro-batches that contain recent data.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.clock import epoch_micros, from_epoch_micros
from flowtable.functions.columns import typed_lit
from flowtable.streaming.deliveries import MICRO_BATCH_COLUMN, Delivery, MicroBatchStore

# Sentinel values outside Spark's timestamp range (years 1 to 9999).
MIN_TIME = -(10**17)
MAX_TIME = 10**18


class TimeRange(NamedTuple):
    """The minimum and maximum timestamps of a set of rows."""

    first: int
    last: int


def compute_time_range(df: DataFrame, time_col: str) -> TimeRange | None:
    """Return the minimum and maximum of ``time_col``, or None if the input is empty. Triggers a Spark job."""
    min_time, max_time = df.agg(
        epoch_micros(F.min(time_col)), epoch_micros(F.max(time_col))
    ).first()
    return None if min_time is None else TimeRange(min_time, max_time)


class TieredTimeTable:
    """An append-only table of micro-batches with tiered compaction.

    Every ``merge_every`` segments in a tier are compacted into one segment in the next tier. The segment count and
    write amplification therefore grow only logarithmically with the number of micro-batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, time_col: str, merge_every: int = 16
    ):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self._single = MicroBatchStore(spark, path)
        # A compacted segment uses its last micro-batch ID and stores its first under the 'oldest' metadata key.
        self._merged = MicroBatchStore(spark, f"{path}/merged")
        self._time = time_col
        self._merge_every = merge_every

    def add(self, df: DataFrame, batch_id: int) -> TimeRange | None:
        """Append a micro-batch and return its time range."""
        self._merge_before(batch_id)
        metadata = self._single.write(df, batch_id, self._describe).facts
        return TimeRange(**metadata) if metadata else None

    def read(self, since: int, before: int) -> DataFrame:
        """Read rows at or after ``since`` from micro-batch IDs below ``before``, which must be at least the latest ID."""
        matching_segments = [
            segment
            for segment in self._parts(before)
            if "last" in segment.facts and segment.facts["last"] >= since
        ]
        return self._rows(matching_segments).filter(
            F.col(self._time) >= from_epoch_micros(since)
        )

    def _merge_before(self, batch_id: int) -> None:
        """Compact only micro-batches before ``batch_id``, since those can no longer be replayed."""
        span = 1
        while batch_id and batch_id % (span * self._merge_every) == 0:
            span *= self._merge_every
        segments = [
            segment
            for segment in self._parts(batch_id)
            if segment.number >= batch_id - span
        ]
        if len(segments) > 1:
            oldest_id = _get_oldest_micro_batch(segments[-1])
            self._merged.write(
                self._rows(segments),
                batch_id - 1,
                lambda df: {"oldest": oldest_id, **self._describe(df)},
            )
            self._single.discard_before(batch_id, since=oldest_id)
            self._merged.discard_before(batch_id - 1, since=oldest_id)

    def _parts(self, before: int) -> list[Delivery]:
        """List the segments not superseded by compaction, newest first."""
        all_segments = self._merged.finished(before) + self._single.finished(before)
        active_segments = []
        for segment in sorted(
            all_segments,
            key=lambda segment: (-segment.number, _get_oldest_micro_batch(segment)),
        ):
            if not active_segments or segment.number < _get_oldest_micro_batch(
                active_segments[-1]
            ):
                active_segments.append(segment)
        return active_segments

    def _rows(self, segments: Sequence[Delivery]) -> DataFrame:
        compacted = [segment for segment in segments if "oldest" in segment.facts]
        uncompacted = [segment for segment in segments if "oldest" not in segment.facts]
        dfs = [
            store.read(store_segments)
            for store, store_segments in (
                (self._merged, compacted),
                (self._single, uncompacted),
            )
            if store_segments
        ]
        if not dfs:
            raise LookupError("no stored row is that recent")
        return reduce(DataFrame.unionByName, dfs).drop(MICRO_BATCH_COLUMN)

    def _describe(self, written_df: DataFrame) -> dict[str, int]:
        time_range = compute_time_range(written_df, self._time)
        return time_range._asdict() if time_range else {}


class IntervalTable:
    """A table where each micro-batch overwrites all rows at or after a given timestamp."""

    def __init__(self, spark: SparkSession, path: str, time_col: str):
        self._folder = MicroBatchStore(spark, path)
        self._time = time_col

    def replace_from(self, start_time: int, df: DataFrame, batch_id: int) -> None:
        """Publish micro-batch ``batch_id``, overwriting the range from ``start_time`` onward with its rows in that range."""
        replacement_df = df.filter(F.col(self._time) >= from_epoch_micros(start_time))
        self._folder.write(replacement_df, batch_id, lambda _: {"start": start_time})

    def read(self, since: int = MIN_TIME, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of the start of micro-batch ``before``.

        Rows are valid up to the earliest start time of any later micro-batch. This needs only a filter, not a shuffle.
        """
        active_batches = []
        valid_until = {}
        earliest_start = MAX_TIME
        for micro_batch in reversed(self._folder.finished(before)):
            if max(micro_batch.facts["start"], since) < earliest_start:
                active_batches.append(micro_batch)
                valid_until[micro_batch.number] = earliest_start
                earliest_start = micro_batch.facts["start"]
        df = self._folder.read(active_batches)
        batch_ids = range(active_batches[-1].number, active_batches[0].number + 1)
        upper_bounds = typed_lit(
            [valid_until.get(batch_id) for batch_id in batch_ids], "array<bigint>"
        )
        timestamp = F.col(self._time)
        upper_bound = F.get(upper_bounds, F.col(MICRO_BATCH_COLUMN) - batch_ids.start)
        return df.filter(
            (timestamp >= from_epoch_micros(since))
            & (timestamp < from_epoch_micros(upper_bound))
        ).drop(MICRO_BATCH_COLUMN)


def _get_oldest_micro_batch(segment: Delivery) -> int:
    return segment.facts.get("oldest", segment.number)
