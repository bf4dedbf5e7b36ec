"""Append-only wide-column tables, stored as one Parquet row per cell version.

Each cell holds a binary value keyed by row key, column family, qualifier and version timestamp. Cells are never
updated in place: writes append new versions, and scans return the latest.
"""

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from flowtable.functions.binary import from_bytes, to_bytes
from flowtable.functions.clock import epoch_micros, from_epoch_micros
from flowtable.operators.ordering import add_row_numbers
from flowtable.plans.storage import Location
from flowtable.sources.records import Schema, as_struct_type

CELL_SCHEMA = "row_key string, col_family string, qualifier string, written_at timestamp_ntz, cell_value binary"


def get_latest_rows(cells_df: DataFrame, family: str, schema: Schema) -> DataFrame:
    """Return one typed row per ``row_key``, with the latest value of each qualifier in ``schema``.

    A missing, null or undecodable cell yields null, with no fallback to older versions. Partial aggregation keeps
    only the latest versions in each task, so a row with millions of versions adds no shuffle cost.
    """

    def get_latest_value(field: StructField) -> Column:
        matches_field = (F.col("col_family") == family) & (
            F.col("qualifier") == field.name
        )
        value = F.max_by("cell_value", F.when(matches_field, F.col("written_at")))
        return from_bytes(value, field.dataType).alias(field.name)

    return cells_df.groupBy("row_key").agg(
        *(get_latest_value(field) for field in as_struct_type(schema))
    )


def to_cells(df: DataFrame, family: str) -> DataFrame:
    """Unpivot each record into one cell per column, using ``row_key`` and ``written_at`` as identifier columns."""
    fields = [
        field for field in df.schema if field.name not in ("row_key", "written_at")
    ]
    encoded_df = df.withColumns(
        {field.name: to_bytes(field.name, field.dataType) for field in fields}
    )
    cells_df = encoded_df.unpivot(
        ["row_key", "written_at"],
        [field.name for field in fields],
        "qualifier",
        "cell_value",
    )
    return cells_df.select(
        "row_key",
        F.lit(family).alias("col_family"),
        "qualifier",
        "written_at",
        "cell_value",
    )


@dataclass(frozen=True)
class CellTable:
    """A wide-column table stored in a directory created on first write. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def cells(self) -> DataFrame:
        """Return all stored versions of every cell."""
        if not Location(self.spark, self.path).exists():
            return self.spark.read.schema(CELL_SCHEMA).parquet()
        return self.spark.read.schema(CELL_SCHEMA).parquet(self.path)

    def scan(
        self, family: str, schema: Schema, as_of: datetime | None = None
    ) -> DataFrame:
        """Return the latest snapshot as typed rows, or the snapshot at ``as_of`` (UTC); see :func:`get_latest_rows`."""
        cells_df = self.cells()
        if as_of is not None:
            cells_df = cells_df.filter(
                F.col("written_at") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
            )
        return get_latest_rows(cells_df, family, schema)

    def append(self, cells_df: DataFrame) -> None:
        """Append cells, preserving their version timestamps."""
        cells_df.select(*as_struct_type(CELL_SCHEMA).names).write.mode(
            "append"
        ).parquet(self.path)

    def put(self, df: DataFrame, family: str, order: str) -> int:
        """Upsert records by ``row_key`` as new cell versions and return the record count.

        Each record gets a unique microsecond timestamp, in ascending ``order``, later than both the current time
        and the latest stored cell. The last record per key takes precedence, and versions of a cell never tie.
        """
        max_stored_micros = (
            self.cells().agg(epoch_micros(F.max("written_at"))).first()[0]
        )
        base_micros = max(time.time_ns() // 1_000, max_stored_micros or 0)
        numbered_df = add_row_numbers(df, order, name="written_at").drop(order)
        timestamped_df = numbered_df.withColumn(
            "written_at", from_epoch_micros(F.col("written_at") + base_micros)
        )
        self.append(to_cells(timestamped_df, family))
        return numbered_df.count()
