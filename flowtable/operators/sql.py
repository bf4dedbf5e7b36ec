"""Run SQL queries against DataFrames."""

from pyspark.sql import DataFrame


def query_view(
    df: DataFrame, view_name: str, sql: str, **parameters: object
) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql``, binding ``parameters`` to its ``:name`` markers.

    The view replaces any existing temporary view with the same name and remains available in the session.
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql, args=parameters)
