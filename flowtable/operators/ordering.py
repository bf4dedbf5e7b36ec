"""Global sorting, row numbering and top-N queries."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, typed_lit
from flowtable.plans.sizing import task_count
from flowtable.plans.workspace import checkpoint

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def sort_rows(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort globally, keeping partitions balanced even if most rows share one sort key.

    A regular sort sends equal keys to one task. Using the source partition ID as a tiebreaker lets rows with
    equal keys be split into ranges no larger than the input partitions.
    """
    # Set the partition count explicitly: identical rows compress well, so AQE would coalesce the ranges again.
    num_partitions = task_count(df)
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *order, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*order)


def add_row_numbers(
    df: DataFrame, *order: ColumnOrName, name: str = "row_no"
) -> DataFrame:
    """Sort the rows and prepend a column of consecutive row numbers starting at 1. The result stays sorted.

    An unpartitioned ``row_number()`` runs in a single task. Instead, each task numbers its own sorted partition,
    and only the partition sizes are collected to compute offsets. The sort is checkpointed eagerly, so row
    numbers remain stable even after executor loss.
    """
    sorted_df = checkpoint(
        sort_rows(df, *order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    partition_offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    partition_offset = F.get(typed_lit(partition_offsets, "array<bigint>"), "_range")
    return sorted_df.select(
        (partition_offset + F.col("_place")).alias(name), *df.columns
    )


def get_top_n(
    df: DataFrame, n: int, *order: ColumnOrName, name: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, ranked from 1.

    Each task emits only its local top N, and the ranking window runs after the limit, so it sees at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(name), *df.columns)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    *order: ColumnOrName,
    name: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, ranked from 1.

    Spark limits each group to ``n`` rows per task before the shuffle, so a large group does not overload one
    task. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    other_cols = [column for column in df.columns if column not in keys]
    return df.select(*keys, row_number.alias(name), *other_cols).filter(
        F.col(name) <= n
    )
