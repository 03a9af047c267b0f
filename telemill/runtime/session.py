"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These options only improve performance or reduce console output; they never affect results.
RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every export cycle reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended options; `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("telemill")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**RECOMMENDED_OPTIONS, **(options or {})}).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        # In local mode, listing files on the driver is much faster than one task per directory.
        spark.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", "100000"
        )
    return spark
