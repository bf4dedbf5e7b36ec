"""Built-in queries over a folder of Parquet tables; the README lists the tables.

Every query is a function of ``(spark, sf_dir)`` that returns a DataFrame, where ``sf_dir`` is that folder. Queries
that can be expressed in SQL have a reference implementation in the constant ``<NAME>_SQL``, in DuckDB's dialect over
views named after the tables. The reference SQL is used to verify results in tests and never runs in a job.
"""
