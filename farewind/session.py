"""Spark session builders for the CLI and local development. Jobs accept any session and never change its config."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up an iteration's checkpoint once the next iteration no longer references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A response body can be 70 kB, and the Parquet reader holds a whole batch of them per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording the Python call site of every column expression dominates the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` unless set in ``settings``."""
    return (
        SparkSession.builder.appName("farewind")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned for megabyte-scale tables on local disk."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return build_session({**local_settings, **(settings or {})})
