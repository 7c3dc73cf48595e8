"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily lookup tables are repetitive and compress very well. Without this factor, Spark would
    # use their on-disk size as its estimate and broadcast tables that are far too large in memory.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Fits one day of lookups for the largest possible network; longer histories are shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("mastwatch")
    builder = builder.config(map={**RECOMMENDED_CONF, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()
