"""Scratch space that is shared by all executors and survives executor loss.

It is located under the cluster's ``spark.checkpoint.dir``. Each application creates one uniquely named folder
there and deletes only that folder on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowtable.plans.storage import Location

_application_folders: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path. Data written there is retained until the application exits."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = Location(spark, folder).resolve()
        file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitioning and order."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(
            new_scratch_path(rows.sparkSession, "checkpoints")
        )
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame as Parquet and read it back, using a new scratch folder unless one is given.

    Unlike a checkpoint, Parquet gives the optimizer accurate size statistics and supports column pruning.
    """
    folder = folder or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = (
            Location(spark, checkpoint_dir or _get_fallback_root(spark))
            / f"flowtable-{uuid.uuid4().hex}"
        )
        folder.make_folder()
        file_system, path = folder.resolve()
        file_system.deleteOnExit(path)
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def _get_fallback_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    if spark_context.getCheckpointDir():
        return spark_context.getCheckpointDir()
    if spark_context.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
