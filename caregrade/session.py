"""Spark session defaults tuned for these jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A scoring plan generates more classes than the default codegen cache holds. A larger cache
    # lets later jobs and micro-batches reuse code that the JVM has already compiled.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # A task writes this many output partitions concurrently before falling back to a sort.
    OPEN_FILES_SETTING: "32",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_default_setting(spark: SparkSession, key: str) -> None:
    """Apply one of the :data:`DEFAULT_SETTINGS` unless the session already sets it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, DEFAULT_SETTINGS[key])


def build_session(
    app_name: str = "caregrade", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` extend and override :data:`DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
