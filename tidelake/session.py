"""Build a Spark session with the default configuration for tidelake jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column expression makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run consists of many short queries. They reuse generated code only if it stays cached, and
    # they compile faster without a per-session class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tidelake",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the configured master, or in local mode with `local_cores`."""
    options = dict(_SETTINGS)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
            "spark.ui.showConsoleProgress": "false",
        }
    options |= settings or {}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
