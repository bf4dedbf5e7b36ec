"""Stream DataFrames through a file-based queue, or replay a historical table in order."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from flowtable.functions.clock import epoch_micros
from flowtable.functions.numbers import truncated_divide
from flowtable.plans.storage import Location
from flowtable.plans.workspace import temporary_folder
from flowtable.streaming.control import Run, StartJob
from flowtable.streaming.sources import build_file_stream_reader

# Tasks read whole row groups, so small row groups keep reads parallel even if only a few tasks wrote the dataset.
_ROW_GROUP_BYTES = 4 << 20
_REPLAY_POLL_INTERVAL = timedelta(milliseconds=20)


class DatasetQueue:
    """A dataset queue on shared storage. Datasets can be enqueued while the stream runs, and each is read once."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._incoming = Location(spark, folder) / "incoming"
        self._ready = Location(spark, folder) / "ready"
        self._ready.make_folder()

    def stream(self, delivery_bytes: int | None = None) -> DataFrame:
        """Stream all current and future queued datasets. See ``build_file_stream_reader`` for the size limit."""
        reader = (
            build_file_stream_reader(self._spark, delivery_bytes)
            .schema(self._schema)
            .option("recursiveFileLookup", "true")
        )
        return reader.parquet(self._ready.path)

    def put(self, df: DataFrame) -> None:
        """Enqueue a DataFrame, staging it first so the stream never reads a partially written file."""
        self._release(self._write_aside(df))

    def put_in_steps(self, df: DataFrame, step: Column) -> Iterator[int]:
        """Enqueue rows by ascending integer ``step``, yielding after each step. The input is scanned only once."""
        staging_dir = self._write_aside(df.withColumn("_step", step), "_step")
        partition_dirs = {
            int(name.partition("=")[2]): staging_dir / name
            for name in staging_dir.names()
            if "=" in name
        }
        for number in sorted(partition_dirs):
            self._release(partition_dirs[number])
            yield number

    def _write_aside(self, df: DataFrame, *partition_by: str) -> Location:
        folder = self._incoming / uuid.uuid4().hex
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *partition_by
        ).parquet(folder.path)
        return folder

    def _release(self, dataset: Location) -> None:
        dataset.move_to(self._ready / uuid.uuid4().hex)


def replay(
    df: DataFrame, order: str, start_job: StartJob, deliveries: int = 2
) -> DataFrame:
    """Run a streaming job over a historical table as an ordered backfill and return its result.

    A file stream reads a table's files in arbitrary order, so a watermark would drop on-time rows as late. To avoid
    this, the table is split into ``deliveries`` equal-width ranges of ``order``, a non-null integer or timestamp
    column. More micro-batches let the job evict state sooner. The watermark advances once per micro-batch, so their
    count affects the result and is never derived from the table or cluster size. Halfway through, the job is
    stopped and restarted from its checkpoint.
    """
    if deliveries < 1:
        raise ValueError("a replay needs at least one delivery")
    run = Run.over(df, _REPLAY_POLL_INTERVAL)
    range_index = _get_range_index(df, order, deliveries)
    with temporary_folder(df.sparkSession, "queue") as folder, ExitStack() as job_stack:
        queue = DatasetQueue(df.sparkSession, folder, df.schema)
        if range_index is None:
            queue.put(df)
            return (
                job_stack.enter_context(start_job(queue.stream(), run)).drain().result()
            )
        job, restarted = None, False
        for number in queue.put_in_steps(df, range_index):
            job = job or job_stack.enter_context(start_job(queue.stream(), run))
            read_result = job.drain().result
            if not restarted and 2 * (number + 1) >= deliveries:
                job_stack.close()
                job, restarted = None, True
        return read_result()


def _get_range_index(df: DataFrame, order: str, num_ranges: int) -> Column | None:
    """Return each row's index among equal-width ranges of ``order``, or None if the input is empty."""
    to_number = (
        epoch_micros
        if isinstance(df.schema[order].dataType, TimestampNTZType)
        else _as_long
    )
    min_value, max_value = df.agg(
        to_number(F.min(order)), to_number(F.max(order))
    ).first()
    if min_value is None:
        return None
    return truncated_divide(
        to_number(F.col(order)) - min_value,
        F.lit((max_value - min_value) // num_ranges + 1),
    )


def _as_long(number: Column) -> Column:
    return number.cast("long")
