"""Streaming sinks for the append, complete and update output modes.

Executors write results to shared storage, so unlike with Spark's memory sink they need not fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.streaming.control import Operation, Run, StreamingJob, unchanged
from flowtable.streaming.deliveries import MICRO_BATCH_COLUMN, Delivery, MicroBatchStore

_TOMBSTONE_COLUMN = "_removed"


class SnapshotTable:
    """A table that is fully overwritten by each micro-batch.

    Superseded versions are retained for ``grace`` more micro-batches so that in-progress reads can finish.
    """

    def __init__(self, spark: SparkSession, path: str, grace: int = 16):
        self._folder = MicroBatchStore(spark, path)
        # Always retain the previous version, since a replayed micro-batch starts from it.
        self._grace = max(grace, 1)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``df`` as the snapshot for micro-batch ``batch_id``."""
        self._folder.write(df, batch_id)
        self._folder.discard_before(batch_id - self._grace)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the start of micro-batch ``before``."""
        return self._folder.read(self._folder.finished(before)[-1:]).drop(
            MICRO_BATCH_COLUMN
        )


class UpsertTable:
    """A keyed merge-on-read table where each micro-batch writes only changed rows. Null is a valid key.

    Reads return the latest row per key. A full snapshot is written every ``snapshot_every`` micro-batches,
    which caps how many a reader has to open. Data older than the previous snapshot is then deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._folder = MicroBatchStore(spark, path)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(
        self, changes: DataFrame, batch_id: int, remove_if: Column | bool = False
    ) -> None:
        """Upsert one row per key. A row that matches ``remove_if`` deletes its key instead."""
        changes = changes.withColumn(
            _TOMBSTONE_COLUMN, F.coalesce(F.lit(remove_if), F.lit(False))
        )
        previous_batches = self._since_snapshot(before=batch_id)
        if len(previous_batches) < self._snapshot_every:
            self._folder.write(changes, batch_id)
        else:
            versions = self._folder.read(previous_batches).unionByName(
                changes.withColumn(MICRO_BATCH_COLUMN, F.lit(batch_id))
            )
            self._folder.write(
                self._newest(versions).filter(~F.col(_TOMBSTONE_COLUMN)),
                batch_id,
                lambda _: {"snapshot": 1},
            )
            self._folder.discard_before(previous_batches[0].number)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of micro-batch ``before``.

        If ``keys`` is given, rows with other keys are filtered out during the scan.
        """
        micro_batches = self._since_snapshot(before)
        versions = self._folder.read(micro_batches)
        if keys is not None:
            versions = versions.join(
                keys,
                [versions[key].eqNullSafe(keys[key]) for key in self._keys],
                "left_semi",
            )
        latest_df = self._newest(versions) if len(micro_batches) > 1 else versions
        return latest_df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(
            _TOMBSTONE_COLUMN, MICRO_BATCH_COLUMN
        )

    def _since_snapshot(self, before: int | None) -> list[Delivery]:
        micro_batches = self._folder.finished(before)
        snapshot_indices = [
            index
            for index, micro_batch in enumerate(micro_batches)
            if "snapshot" in micro_batch.facts
        ]
        return micro_batches[max(snapshot_indices, default=0) :]

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = [
            column for column in versions.columns if column != MICRO_BATCH_COLUMN
        ]
        latest_values = [
            F.max_by(column, MICRO_BATCH_COLUMN).alias(column)
            for column in columns
            if column not in self._keys
        ]
        return versions.groupBy(*self._keys).agg(*latest_values).select(*columns)


def append_rows(stream: DataFrame, run: Run) -> StreamingJob:
    """Write each row once in append mode, with no later updates. Aggregates are written when their window closes."""
    spark = stream.sparkSession
    output_path = run.path("output")
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
    )
    return run.start(
        spark, writer, lambda: spark.read.schema(stream.schema).parquet(output_path)
    )


def publish_snapshot(
    aggregated_df: DataFrame, run: Run, transform: Operation = unchanged
) -> StreamingJob:
    """Apply ``transform`` to the full aggregate and publish it after each micro-batch (complete mode)."""
    table = SnapshotTable(aggregated_df.sparkSession, run.path("output"))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch_df), batch_id)

    return run.for_each_delivery(aggregated_df, publish_batch, table.read, "complete")


def upsert_changes(
    aggregated_df: DataFrame,
    run: Run,
    keys: Sequence[str],
    transform: Operation = unchanged,
    remove_if: Column | bool = False,
) -> StreamingJob:
    """Apply ``transform`` to the changed rows and upsert them by key after each micro-batch (update mode)."""
    table = UpsertTable(aggregated_df.sparkSession, run.path("output"), keys)

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        table.upsert(transform(changes), batch_id, remove_if)

    return run.for_each_delivery(aggregated_df, upsert_batch, table.read, "update")
