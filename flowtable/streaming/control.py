"""Starting, awaiting and stopping streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowtable.plans.settings import overridden, get_unset_defaults
from flowtable.plans.sizing import (
    estimate_size_bytes,
    get_executor_memory_bytes,
    task_count,
)
from flowtable.plans.storage import Location
from flowtable.plans.workspace import new_scratch_path

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted directory, Spark's default checkpoint file manager spawns several shell processes per commit. Hadoop's
# FileSystem API renames just as atomically there, and it already writes a checksum alongside every file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Compressed columnar data expands into heap objects, and the state store retains several versions of each.
_STATE_BYTES_PER_INPUT_BYTE = 100
# Each state partition commits its own files after every micro-batch, however few rows it holds.
_LEAST_INPUT_BYTES_PER_PARTITION = 1 << 20


@dataclass(frozen=True)
class StreamingJob:
    """A started query and a reader for its output. When used as a context manager, it stops the query on exit."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def wait(self) -> "StreamingJob":
        """Block until the query terminates, and raise its exception if it failed."""
        self.query.awaitTermination()
        return self

    def drain(self) -> "StreamingJob":
        """Block until all available input is processed. The query keeps running."""
        self.query.processAllAvailable()
        return self

    def finish(self) -> DataFrame:
        """Wait for a self-terminating job and return its result."""
        with self:
            return self.wait().result()

    def stop(self) -> None:
        """Stop the query. Any in-flight micro-batch is replayed on restart."""
        self.query.stop()

    def __enter__(self) -> "StreamingJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()


@dataclass(frozen=True)
class Run:
    """Storage, trigger and state configuration for a streaming job.

    Attributes:
        folder: The directory for checkpoint, state and output, which must stay together. Must be on shared storage.
        every: The trigger interval. If unset, the job processes all available input and then stops.
        small_state: Keep Spark's aggregation state on the heap, which is several times faster than RocksDB on disk
            but must fit in memory. A state store provider configured on the session always takes precedence.
        partitions: The number of shuffle and state partitions; an existing checkpoint keeps its original count.
            Defaults to the session's ``spark.sql.shuffle.partitions`` if set, otherwise one per core.
    """

    folder: str
    every: timedelta | None = None
    small_state: bool = False
    partitions: int | None = None

    @classmethod
    def over(cls, bounded_df: DataFrame, every: timedelta | None = None) -> "Run":
        """Create a run in scratch space for a bounded input, using its size to estimate the maximum state size."""
        spark = bounded_df.sparkSession
        size_bytes = estimate_size_bytes(bounded_df)
        fits_in_memory = (
            size_bytes * _STATE_BYTES_PER_INPUT_BYTE <= get_executor_memory_bytes(spark)
        )
        partitions = min(
            task_count(bounded_df), 1 + size_bytes // _LEAST_INPUT_BYTES_PER_PARTITION
        )
        return cls(
            new_scratch_path(spark, "stream"),
            every,
            small_state=fits_in_memory,
            partitions=partitions,
        )

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of ``folder``."""
        return f"{self.folder.rstrip('/')}/{name}"

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        read_result: Callable[[], DataFrame],
    ) -> StreamingJob:
        """Start a writer with this run's checkpoint and trigger."""
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every // timedelta(milliseconds=1)} milliseconds"
            )
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with overridden(spark, self._settings(spark)):
            return StreamingJob(
                writer.option("checkpointLocation", self.path("checkpoint")).start(),
                read_result,
            )

    def for_each_delivery(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        read_result: Callable[[], DataFrame],
        mode: str = "append",
    ) -> StreamingJob:
        """Call ``handler(df, micro_batch_id)`` for each micro-batch. The last one is replayed after a failure."""
        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(handler),
            read_result,
        )

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the shuffle partition, state store and checkpoint settings for this run."""
        defaults = {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        if not self.small_state:
            defaults |= _ROCKSDB_SETTINGS
        if Location(spark, self.folder).is_mounted():
            defaults |= _MOUNTED_CHECKPOINT_SETTINGS
        return get_unset_defaults(spark, defaults) | (
            {_SHUFFLE_PARTITIONS_KEY: str(self.partitions)} if self.partitions else {}
        )


StartJob = Callable[[DataFrame, Run], StreamingJob]
"""A function that starts a streaming job given its input and run configuration."""

Operation = Callable[[DataFrame], DataFrame]
"""A transformation of a static DataFrame. It may use operations unsupported on streams, such as sorting and ranking."""


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity operation)."""
    return rows
