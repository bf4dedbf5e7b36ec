"""Partitioning strategies and helpers for inspecting row distribution."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, as_column
from flowtable.operators.grouping import count_by

Partitioner = Callable[[Column, int], Column]
"""Maps a key and a partition count to a partition ID in ``[0, count)``."""


def by_remainder(key: Column, count: int) -> Column:
    """Partition an integer key by non-negative modulo. For example, with ten partitions, -13 maps to 7."""
    return F.pmod(key, F.lit(count))


def by_hash(key: Column, count: int) -> Column:
    """Partition a key of any type by its hash."""
    return by_remainder(F.hash(key), count)


def get_partition_id(key: ColumnOrName, count: int, partitioner: Partitioner) -> Column:
    """Apply a placement rule; the job fails if the rule names a partition that does not exist."""
    if count < 1:
        raise ValueError("there must be at least one partition")
    partition_id = partitioner(as_column(key), count)
    out_of_range_error = F.raise_error(
        f"the placement rule gave no number from 0 to {count - 1}"
    )
    return (
        F.when(partition_id.between(0, count - 1), partition_id)
        .otherwise(out_of_range_error)
        .cast("int")
    )


def partition_by_key(
    df: DataFrame, key: ColumnOrName, count: int, partitioner: Partitioner = by_hash
) -> DataFrame:
    """Repartition into exactly ``count`` partitions, using ``partitioner`` to assign each key to one.

    Rows with the same key are co-located by design, so a hot key produces a skewed partition. For even sizes, use
    :func:`repartition_round_robin`.
    """
    return df.repartitionById(count, get_partition_id(key, count, partitioner))


def repartition_round_robin(df: DataFrame, count: int) -> DataFrame:
    """Distribute rows round-robin across exactly ``count`` partitions, regardless of their content."""
    return df.repartition(count)


def get_key_distribution(df: DataFrame, key: str) -> DataFrame:
    """Return the row count (``n``) per key and partition (``partition_no``)."""
    return count_by(
        df.select(key, F.spark_partition_id().alias("partition_no")),
        key,
        "partition_no",
    )


def get_partition_sizes(df: DataFrame, count: int) -> DataFrame:
    """Return the row count (``n``) for each of the ``count`` partitions (``partition_no``), including empty ones."""
    observed_df = df.select(
        F.spark_partition_id().alias("partition_no"), F.lit(1).alias("n")
    )
    all_partitions_df = df.sparkSession.range(count, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    return (
        observed_df.union(all_partitions_df)
        .groupBy("partition_no")
        .agg(F.sum("n").alias("n"))
    )
