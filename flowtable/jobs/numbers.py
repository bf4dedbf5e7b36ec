"""Jobs on files with one integer per line. Surrounding whitespace is allowed; malformed lines are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.numbers import parse_number
from flowtable.functions.text import format_tuple
from flowtable.operators.grouping import count_by
from flowtable.operators.ordering import add_row_numbers
from flowtable.operators.partitioning import Partitioner
from flowtable.plans.reuse import compute_once
from flowtable.plans.storage import Location
from flowtable.sources.text import (
    read_lines,
    write_lines,
    write_numbered_files,
    write_numbered_folders,
)
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.queue import DatasetQueue
from flowtable.streaming.sinks import upsert_changes


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its parsed integer ``num``, dropping malformed lines."""
    return (
        compute_once(lines, num=parse_number("line", padded=True))
        .filter(F.col("num").isNotNull())
        .drop("line")
    )


def find_extremes(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with ``max_num`` and ``min_num`` across all files, or no rows if there are no numbers."""
    numbers = parse_numbers(read_lines(spark, path))
    return numbers.agg(
        F.max("num").alias("max_num"), F.min("num").alias("min_num")
    ).dropna()


def merge_sort(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write all numbers in ascending order as ``(row_no,num)`` lines to a new directory, and return those rows."""
    Location(spark, output_path).require_absent()
    numbered = add_row_numbers(parse_numbers(read_lines(spark, input_path)), "num")
    write_lines(numbered, output_path, format_tuple("row_no", "num"))
    return numbered


def write_partitioned_numbers(
    lines: DataFrame,
    output_path: str,
    partitioner: Partitioner,
    num_partitions: int,
    in_folders: bool = False,
) -> None:
    """Write each number to the numbered file that the placement rule picks.

    With ``in_folders``, each file becomes a folder whose parts all tasks write in parallel.
    """
    write = write_numbered_folders if in_folders else write_numbered_files
    write(parse_numbers(lines), output_path, "num", partitioner, num_partitions)


def count_remainders(queue: DatasetQueue, run: Run, modulus: int) -> StreamingJob:
    """Count the numbers in each queued dataset by ``remainder``, which takes the sign of the dividend.

    Each queued row has a ``line`` and the ``file_name`` of its dataset.
    """
    remainders = parse_numbers(queue.stream()).withColumn(
        "remainder", (F.col("num") % modulus).cast("int")
    )
    keys = ["file_name", "remainder"]
    return upsert_changes(count_by(remainders, *keys), run, keys)
