"""Streaming text sources. Each returns the text as ``body`` and its ``arrival_time`` in UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flowtable.functions.clock import from_instant


def open_line_stream(
    spark: SparkSession,
    *,
    host: str | None = None,
    port: int | None = None,
    folder: str | None = None,
    file_format: str = "text",
    delivery_bytes: int | None = None,
) -> DataFrame:
    """Open a line source: either a host and a port, or a folder of 'text' files or recorded 'parquet' messages."""
    if folder is None and host and port:
        return read_socket_lines(spark, host, port)
    if folder is None or host or port:
        raise ValueError("give either a host and a port, or a folder")
    if file_format not in ("text", "parquet"):
        raise ValueError(
            f"a watched folder holds 'text' or 'parquet' files, not {file_format!r}"
        )
    read_stream = text_folder_lines if file_format == "text" else parquet_stream
    return read_stream(spark, folder, delivery_bytes=delivery_bytes)


def build_file_stream_reader(
    spark: SparkSession, delivery_bytes: int | None
) -> DataStreamReader:
    """Build a reader that reads at most ``delivery_bytes`` per micro-batch, but always at least one file.

    The limit bounds how much data is reprocessed after a failure. Pending files are read in arbitrary order,
    so use it only for jobs whose result does not depend on row order.
    """
    return (
        spark.readStream.option("maxBytesPerTrigger", delivery_bytes)
        if delivery_bytes
        else spark.readStream
    )


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Sockets are not replayable, so in-flight lines are lost if the job fails."""
    socket_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return socket_df.select(
        F.col("value").alias("body"), from_instant("timestamp").alias("arrival_time")
    )


def text_folder_lines(
    spark: SparkSession, folder: str, delivery_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of each file in a folder once, using the file's modification time as ``arrival_time``."""
    arrival_time = from_instant("_metadata.file_modification_time")
    lines = build_file_stream_reader(spark, delivery_bytes).text(folder)
    return lines.select(
        F.col("value").alias("body"), arrival_time.alias("arrival_time")
    )


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    delivery_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet table, including files added later. ``path`` may point to a single file."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = build_file_stream_reader(spark, delivery_bytes).schema(
        schema or spark.read.parquet(path).schema
    )
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def read_kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topics: str
) -> DataFrame:
    """Subscribe to a comma-separated list of Kafka topics. Requires Spark's ``spark-sql-kafka`` package."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(parse_topic_names(topics)),
    }
    return decode_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Select ``topic``, the UTF-8 decoded value as ``body`` and the record timestamp as ``arrival_time``."""
    body = F.make_valid_utf8(F.col("value").cast("string"))
    return records.select(
        "topic", body.alias("body"), from_instant("timestamp").alias("arrival_time")
    )


def filter_by_topics(messages: DataFrame, topics: str) -> DataFrame:
    """Return the messages whose ``topic`` is in the comma-separated list ``topics``."""
    return messages.filter(F.col("topic").isin(parse_topic_names(topics)))


def parse_topic_names(topics: str) -> list[str]:
    """Parse a comma-separated list of topic names, raising ValueError if there are none."""
    names = [name.strip() for name in topics.split(",") if name.strip()]
    if not names:
        raise ValueError("name at least one topic")
    return names
