"""SparkSession setup for the CLI. Library functions work with any session the caller provides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Up to this many ids in an IN filter, Parquet checks each against every page. Longer lists only prune row groups.
PUSHDOWN_SETTINGS = {"spark.sql.parquet.pushdown.inFilterThreshold": "512"}

SESSION_SETTINGS = {
    **PUSHDOWN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One hybrid run compiles several hundred classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelkin", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit`` or ``overrides``."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
