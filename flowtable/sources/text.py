"""Read and write directories of UTF-8 text files, with one row per line in the ``line`` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, as_column
from flowtable.operators.partitioning import (
    Partitioner,
    partition_by_key,
    get_partition_id,
)
from flowtable.plans.sizing import estimate_size_bytes, get_max_split_bytes
from flowtable.plans.storage import Location

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str, min_partitions: int = 1) -> DataFrame:
    """Read a file, directory or glob, repartitioning inputs too small to produce ``min_partitions`` splits."""
    lines = spark.read.text(path).toDF("line")
    if min_partitions > 1 and estimate_size_bytes(
        lines
    ) < min_partitions * get_max_split_bytes(spark):
        return lines.repartition(min_partitions)
    return lines


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, with a unique ``line_id`` that sorts by file and then by position in the file."""
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("line")
    )


def write_lines(rows: DataFrame, path: str, line: ColumnOrName = "line") -> None:
    """Write one part file per partition and a ``_SUCCESS`` marker to a new directory, preserving row order.

    Fails if the directory already exists. Null values are skipped.
    """
    Location(rows.sparkSession, path).require_absent()
    lines = rows.select(as_column(line).cast("string").alias("line")).filter(
        F.col("line").isNotNull()
    )
    lines.select(escape_leading_bom(F.col("line"))).write.text(path)


def escape_leading_bom(text: Column) -> Column:
    """Double a leading byte order mark (BOM) in a file's first value, because readers strip one from each file."""
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    needs_escape = is_first_row & text.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), text)).otherwise(text)


def write_numbered_files(
    rows: DataFrame, path: str, column: str, placement: Partitioner, file_count: int
) -> None:
    """Write each value of ``column`` as a line to the file ``part-N`` whose number the placement rule picks.

    One task writes one file. For data too large for that, there is :func:`write_numbered_folders`.
    """
    write_lines(
        partition_by_key(rows.select(column), column, file_count, placement),
        path,
        column,
    )


def read_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_numbered_files` into ``file_no`` and ``line`` columns."""
    file_no = F.regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)", 1).cast("int")
    return spark.read.text(path).select(
        file_no.alias("file_no"), F.col("value").alias("line")
    )


def write_numbered_folders(
    rows: DataFrame, path: str, column: str, placement: Partitioner, file_count: int
) -> None:
    """Like :func:`write_numbered_files`, with a ``file_no=N`` partition directory in place of each file.

    Every task writes its own part files to each directory, avoiding both a shuffle and a single-writer bottleneck.
    """
    Location(rows.sparkSession, path).require_absent()
    file_no = get_partition_id(column, file_count, placement).alias("file_no")
    rows.dropna(subset=column).select(
        F.col(column).cast("string"), file_no
    ).write.partitionBy("file_no").text(path)
