"""Helpers that expose the query input tables as DataFrames, streams or text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.plans.workspace import new_scratch_path
from flowtable.sources.cells import CELL_SCHEMA
from flowtable.sources.text import write_lines
from flowtable.streaming.control import Run, StartJob
from flowtable.streaming.queue import replay
from flowtable.streaming.sources import parquet_stream

REPLAY_MICRO_BATCHES = 2

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "topic_messages": (
        "message_id bigint, topic string, thread_id bigint, sender_id bigint, "
        "event_time timestamp_ntz, arrival_time timestamp_ntz, body string"
    ),
    "keyed_values": "pair_id bigint, pair_key string, pair_value int, arrival_time timestamp_ntz",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "payment_lines": _LINES_SCHEMA,
    "number_lines": _LINES_SCHEMA,
    "flower_lines": _LINES_SCHEMA,
    "person_lines": "line_id bigint, folder string, file_name string, line string",
    "student_cells": CELL_SCHEMA,
    "labeled_texts": "text_id bigint, text_body string, text_label double",
    "graph_vertices": (
        "vertex_id bigint, vertex_name string, vertex_kind string, "
        "scores array<int>, devices array<struct<device:string,chip:string>>"
    ),
    "graph_edges": "src_id bigint, dst_id bigint, relation string",
}


def get_table_path(sf_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(sf_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    """Load a table, optionally selecting only the given columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(get_table_path(sf_dir, name))
    return df.select(*columns) if columns else df


def person_lines(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Load ``line_id`` and ``line`` for one dataset: 'profiles', 'people', 'staff' or 'students'."""
    return (
        load(spark, sf_dir, "person_lines")
        .filter(F.col("folder") == folder)
        .select("line_id", "line")
    )


def export_text_files(df: DataFrame, line_col: str = "line") -> str:
    """Write ``line_col`` unchanged to scratch files for jobs that read text, and return the output directory."""
    output_dir = new_scratch_path(df.sparkSession, "text")
    write_lines(df, output_dir, line_col)
    return output_dir


def read_table_stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    return parquet_stream(
        spark, get_table_path(sf_dir, name), SCHEMAS[name], delivery_bytes(spark)
    )


def delivery_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch: ``spark.flowtable.stream.deliveryBytes``, or 1 GB per core if unset."""
    default = spark.sparkContext.defaultParallelism << 30
    return int(spark.conf.get("spark.flowtable.stream.deliveryBytes", str(default)))


def replay_stream(source_df: DataFrame, order: str, start_job: StartJob) -> DataFrame:
    """The result of a streaming job that gets a table in order, in ``spark.flowtable.replay.deliveries`` ranges."""
    num_batches = source_df.sparkSession.conf.get(
        "spark.flowtable.replay.deliveries", str(REPLAY_MICRO_BATCHES)
    )
    return replay(source_df, order, start_job, int(num_batches))


def run_stream(
    spark: SparkSession, sf_dir: str, name: str, start_job: StartJob
) -> DataFrame:
    """Run a streaming job over a table's files and return its result. The job must not depend on row order."""
    return start_job(
        read_table_stream(spark, sf_dir, name), Run.over(load(spark, sf_dir, name))
    ).finish()
