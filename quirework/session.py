"""SparkSession setup and default configuration for this package's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The cluster's configuration takes precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A row may hold an entire book, so Spark's default batch of 4,096 rows can take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def build_session(
    name: str = "quirework",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, default in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark
