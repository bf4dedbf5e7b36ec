"""Size estimates used to choose broadcast joins, task counts and state storage."""

import math

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_TASK = 32 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """True if the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _settings(df.sparkSession).autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return _settings(spark).numShufflePartitions()


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an input split in bytes."""
    return _settings(spark).filesMaxPartitionBytes()


def task_count(df: DataFrame, growth: float = 1) -> int:
    """Return a task count that uses every core and keeps tasks small, allowing for ``growth``-fold data growth."""
    spark = df.sparkSession
    # Joins and sources of unknown size get hugely inflated estimates, so cap at the shuffle partition count.
    tasks_by_size = min(
        estimate_size_bytes(df) * math.ceil(growth) // _BYTES_PER_TASK,
        get_shuffle_partitions(spark),
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to use idle cores, before work that costs far more per row than a shuffle.

    Spark reads a few megabytes of compressed files in one or two tasks, regardless of row count. Streams and inputs
    whose splits already use over half of the cores are returned unchanged, so a large table is never shuffled.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_splits = 1 + size_bytes // _settings(spark).filesOpenCostInBytes()
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_tasks) if num_tasks >= 2 * num_splits else df


def get_executor_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of all active executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def _settings(spark: SparkSession):
    """Return the session's SQLConf, which parses size strings such as '10MB'."""
    return spark._jsparkSession.sessionState().conf()
