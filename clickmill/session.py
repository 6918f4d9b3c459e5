"""Spark settings tuned for logs with many columns. None of them affects query results."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Settings that can be changed at runtime.
WIDE_LOG_SETTINGS = {
    # The JVM does not JIT-compile methods over 8 KB, which a forty-column projection easily
    # exceeds. This limit makes Spark split such code into smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lets identical stages in different jobs reuse the same compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}
# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    # One training period uses more generated classes than Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``WIDE_LOG_SETTINGS`` as defaults and return the session."""
    set_defaults(spark, WIDE_LOG_SETTINGS)
    return spark


@contextlib.contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the active session or create one; the master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return configure_session(SparkSession.getActiveSession() or builder.getOrCreate())
