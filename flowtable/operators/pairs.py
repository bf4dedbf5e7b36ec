"""Narrow transformations on collections and key-value pairs. They never shuffle and also support streaming.

A ``rule`` is a ``Column -> Column`` function. Built-in expressions run in the JVM; for logic that Spark does not
provide, pass a ``pandas_udf`` instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, as_column

ColumnTransform = Callable[[Column], Column]


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Return the rows where ``column`` contains the literal substring ``text``."""
    return df.where(F.col(column).contains(text))


def map_values(
    df: DataFrame, value: str, rule: ColumnTransform, output_col: str | None = None
) -> DataFrame:
    """Replace the ``value`` column with ``rule(value)``, optionally renaming it. Other columns are preserved."""
    return df.withColumn(value, rule(F.col(value))).withColumnRenamed(
        value, output_col or value
    )


def flat_map(
    df: DataFrame,
    column: str,
    rule: ColumnTransform,
    output_col: str,
    position: str | None = None,
) -> DataFrame:
    """Explode the array ``rule(column)`` into one row per element, replacing ``column``. Other columns are preserved.

    ``position`` optionally names an extra column for each element's zero-based index.
    """
    other_cols = [col_name for col_name in df.columns if col_name != column]
    elements = rule(F.col(column))
    if position is None:
        return df.select(*other_cols, F.explode(elements).alias(output_col))
    return df.select(*other_cols, F.posexplode(elements).alias(position, output_col))


def key_by(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Return ``key`` and ``value`` columns, where the value is the entire row as a struct."""
    return df.select(as_column(key).alias("key"), F.struct(*df.columns).alias("value"))


def unpivot_keys_and_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Unpivot each pair into two rows in one scan, with ``side`` ('key' or 'value') and a string ``element``."""
    pairs_df = df.select(
        F.col(key).cast("string").alias("key"),
        F.col(value).cast("string").alias("value"),
    )
    return pairs_df.unpivot([], ["key", "value"], "side", "element")
