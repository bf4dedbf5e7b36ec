"""Column expressions built from native Spark functions that run in the JVM, except the ``text.composed`` UDF."""
