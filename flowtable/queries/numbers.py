"""Queries over text files with one integer per line."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.jobs.numbers import (
    count_remainders,
    find_extremes,
    merge_sort,
    parse_numbers,
    write_partitioned_numbers,
)
from flowtable.operators.partitioning import by_remainder
from flowtable.operators.sketches import estimate_quantiles
from flowtable.plans.workspace import new_scratch_path, temporary_folder
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import export_text_files, load
from flowtable.sources.generated import generate_integer_range
from flowtable.sources.text import read_numbered_files
from flowtable.streaming.control import Run
from flowtable.streaming.queue import DatasetQueue

_NUMBERS = f"(SELECT file_name, {sql.number(sql.trim('line'))} AS num FROM number_lines WHERE num IS NOT NULL)"


def max_min_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum and minimum of the numbers in the files."""
    return find_extremes(spark, export_text_files(load(spark, sf_dir, "number_lines")))


MAX_MIN_NUMBERS_SQL = f"SELECT max(num) AS max_num, min(num) AS min_num FROM {_NUMBERS} HAVING count(*) > 0"


def merge_sort_numbered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the files, sort the numbers ascending, and write them with row numbers to a text folder."""
    return merge_sort(
        spark,
        export_text_files(load(spark, sf_dir, "number_lines")),
        new_scratch_path(spark, "sorted"),
    )


MERGE_SORT_NUMBERED_SQL = (
    f"SELECT row_number() OVER (ORDER BY num) AS row_no, num FROM {_NUMBERS}"
)


def approx_sort_split_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the four quantiles that would split the sorted output into five files of equal size."""
    return estimate_quantiles(
        parse_numbers(load(spark, sf_dir, "number_lines", "line")), "num", pieces=5
    )


def partition_by_remainder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the numbers into files by their remainder modulo ten, and read the files back."""
    output_path = new_scratch_path(spark, "remainders")
    num_files = 10
    write_partitioned_numbers(
        load(spark, sf_dir, "number_lines", "line"),
        output_path,
        by_remainder,
        num_files,
    )
    return read_numbered_files(spark, output_path).select(
        "file_no", F.col("line").cast("long").alias("num")
    )


PARTITION_BY_REMAINDER_SQL = (
    f"SELECT ((num % 10 + 10) % 10)::INT AS file_no, num FROM {_NUMBERS}"
)


def number_range_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the integers from 1 to the number of lines, in five consecutive slices."""
    return generate_integer_range(
        spark, 1, load(spark, sf_dir, "number_lines").count(), slices=5
    )


NUMBER_RANGE_SOURCE_SQL = """
    SELECT num, ((5 * num - 1) // total)::INT AS slice_no
    FROM (SELECT row_number() OVER () AS num, count(*) OVER () AS total FROM number_lines)
"""


def stream_queue_remainders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enqueue the files for a streaming job that counts remainders modulo ten per file, and drain the queue."""
    lines = load(spark, sf_dir, "number_lines", "file_name", "line")
    run = Run.over(lines, every=timedelta(milliseconds=100))
    with temporary_folder(spark, "queue") as folder:
        queue = DatasetQueue(spark, folder, lines.schema)
        with count_remainders(queue, run, modulus=10) as job:
            queue.put(lines)
            return job.drain().result()


STREAM_QUEUE_REMAINDERS_SQL = f"""
    SELECT file_name, (num % 10)::INT AS remainder, count(*) AS n FROM {_NUMBERS} GROUP BY ALL
"""
