"""Copying, previewing and repartitioning files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.jobs.files import copy_csv, copy_text
from flowtable.operators.ordering import get_top_n
from flowtable.operators.partitioning import (
    get_key_distribution,
    partition_by_key,
    get_partition_sizes,
    repartition_round_robin,
)
from flowtable.plans.workspace import new_scratch_path
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import export_text_files, load
from flowtable.sources.files import FORMATS, read_table, read_untyped_csv, write_table
from flowtable.sources.text import read_lines


def text_folder_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the rating files to a new text folder and read it back."""
    output_path = new_scratch_path(spark, "copy")
    copy_text(
        spark, export_text_files(load(spark, sf_dir, "rating_lines")), output_path
    )
    return read_lines(spark, output_path)


TEXT_FOLDER_COPY_SQL = "SELECT line FROM rating_lines"


def csv_untyped_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the first four fields of the payment files, as strings, to a new CSV folder and read it back."""
    output_path = new_scratch_path(spark, "copy")
    num_columns = 4
    copy_csv(
        spark,
        export_text_files(load(spark, sf_dir, "payment_lines")),
        output_path,
        num_columns,
    )
    return read_untyped_csv(spark, output_path, num_columns)


CSV_UNTYPED_COPY_SQL = f"""
    SELECT f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3
    FROM (
        SELECT list_transform(
            regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1), lambda field: nullif(trim(field, '"'), '')
        ) AS f
        FROM payment_lines WHERE {sql.trim("line")} <> ''
    )
"""


def format_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the vertices as Parquet, JSON and CSV, and read each folder back."""
    vertices = load(
        spark, sf_dir, "graph_vertices", "vertex_id", "vertex_name", "vertex_kind"
    )

    def round_trip(file_format: str) -> DataFrame:
        folder = new_scratch_path(spark, file_format)
        write_table(vertices, folder, file_format)
        reloaded_df = read_table(spark, folder, file_format, vertices.schema)
        return reloaded_df.select(F.lit(file_format).alias("file_format"), "*")

    return reduce(lambda acc, df: acc.union(df), map(round_trip, FORMATS))


FORMAT_ROUND_TRIP_SQL = """
    SELECT unnest(['parquet', 'json', 'csv']) AS file_format, vertex_id, vertex_name, vertex_kind FROM graph_vertices
"""


def take_first_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first five lines of the rating files."""
    first_lines = get_top_n(
        load(spark, sf_dir, "rating_lines"), 5, "file_name", "line_id", name="row_no"
    )
    return first_lines.select("row_no", "file_name", "line")


TAKE_FIRST_LINES_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY file_name, line_id) AS INT) AS row_no, file_name, line
    FROM rating_lines QUALIFY row_no <= 5
"""


def hash_repartition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash partition the messages by sender into eight partitions, and report the key distribution."""
    return get_key_distribution(
        partition_by_key(load(spark, sf_dir, "topic_messages"), "sender_id", 8),
        "sender_id",
    )


def rebalance_partition_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition the rating lines round-robin into ten partitions, and report the partition sizes."""
    num_partitions = 10
    return get_partition_sizes(
        repartition_round_robin(load(spark, sf_dir, "rating_lines"), num_partitions),
        num_partitions,
    )
