"""SparkSession builder and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins use no broadcast hints. Adaptive query execution broadcasts a side when runtime statistics show it
    # is small, and otherwise splits skewed partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression dominates the planning time of a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, the streaming queries generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A file stream lists all its directories every batch. With one task per directory, task overhead would dominate.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # JVM case mappings are sufficient for normalizing codes and avoid the seconds that ICU takes to load.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
