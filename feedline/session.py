"""A Spark session with settings suited to these jobs.

Defaults favour large inputs: adaptive execution re-plans joins and
aggregations from runtime sizes, coalesces small shuffle partitions and
splits skewed ones; timestamps are read and written in UTC. Any setting can
be overridden, and settings the cluster already provides are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.showConsoleProgress": "false",
    # No web server unless asked for: batch jobs report through logs and event logs.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "feedline",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; ``conf`` overrides ``DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
