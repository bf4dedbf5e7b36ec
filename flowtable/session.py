"""SparkSession factory for running the jobs as standalone applications."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Sorts write checkpoints to shared storage, which Spark does not clean up by default.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs run the same plans repeatedly; these settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "flowtable", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the Spark UI disabled. Jobs also accept any caller-provided session.

    Set the master, memory and ``spark.checkpoint.dir`` through ``spark-submit`` or ``settings``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
