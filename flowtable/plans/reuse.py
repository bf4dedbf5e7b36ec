"""Avoid recomputation with DataFrame caching and optimizer barriers for column expressions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context and unpersist it on exit.

    Lineage is preserved, so blocks are recomputed after executor loss. An already cached DataFrame is left as is.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines column expressions when it pushes a predicate below a projection, so a line that is parsed
    and then filtered on three fields is parsed four times. A generator blocks this pushdown, and a single-element
    generator adds negligible overhead in generated code.
    """
    for name, column in columns.items():
        rows = rows.withColumn(name, F.explode(F.array(column)))
    return rows
