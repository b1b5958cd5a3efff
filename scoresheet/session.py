"""Spark session configuration shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Game text compresses about 10x, so even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the INT96 default, this type carries the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and iterative jobs reuse plans whose generated classes exceed the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for game archives. These settings do not affect job results."""
    builder = SparkSession.builder.appName("scoresheet").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
