"""DataFrames generated from integer ranges and small in-memory collections."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flowtable.sources.records import Schema, as_struct_type


def generate_integer_range(
    spark: SparkSession, first: int, last: int, slices: int
) -> DataFrame:
    """Generate a ``num`` column from ``first`` to ``last`` inclusive, in contiguous, evenly sized partitions.

    Each task generates its own partition, and ``slice_no`` holds the partition ID.
    """
    range_df = spark.range(first, max(first, last + 1), numPartitions=slices)
    return range_df.select(
        F.col("id").alias("num"), F.spark_partition_id().alias("slice_no")
    )


def create_arrow_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from in-memory rows via Arrow, so later reads do not start Python workers."""
    struct_type = as_struct_type(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
