"""Jobs on user profiles in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.operators.grouping import count_by
from flowtable.operators.ordering import add_row_numbers
from flowtable.plans.reuse import cached
from flowtable.sources.files import read_table, write_table
from flowtable.sources.json_lines import parse_objects
from flowtable.sources.text import read_lines
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.sinks import publish_snapshot
from flowtable.streaming.sources import text_folder_lines

PROFILE_SCHEMA = "name string, age int, hobby string"


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Parse each line that is a JSON object into a profile row, from batch or streaming input."""
    return parse_objects(lines, PROFILE_SCHEMA)


def sort_by_age(lines: DataFrame) -> DataFrame:
    """Return each ``name`` and ``age`` with a row number, ordered by descending age and then by name, nulls last."""
    # A sort reads its input twice, first to sample range boundaries, and caching is cheaper than parsing again.
    with cached(parse_profiles(lines).select("name", "age")) as profiles:
        return add_row_numbers(
            profiles, F.desc_nulls_last("age"), F.asc_nulls_last("name")
        )


def export_names_and_ages(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write each profile's name and age to a new CSV directory, then read back and return the output."""
    profiles = parse_profiles(read_lines(spark, input_path)).select("name", "age")
    write_table(profiles, output_path, "csv")
    return read_table(spark, output_path, "csv", profiles.schema)


def count_hobbies(
    spark: SparkSession,
    input_dir: str,
    run: Run,
    younger_than: int,
    delivery_bytes: int | None = None,
) -> StreamingJob:
    """Stream profile files from a directory and publish the count per ``hobby`` for ages below ``younger_than``."""
    profiles = parse_profiles(
        text_folder_lines(spark, input_dir, delivery_bytes).select(
            F.col("body").alias("line")
        )
    )
    return publish_snapshot(
        count_by(profiles.filter(F.col("age") < younger_than), "hobby"), run
    )
