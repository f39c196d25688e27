"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "riskloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session in UTC. Cluster sizing is left to ``settings`` or ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Let adaptive query execution coalesce the tiny partitions of a small cached result.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Capturing the Python call site of every expression makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs with many steps overflow the default codegen cache of 100 classes, which forces recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Applications are single-user. Per-session class loaders slow down compilation and make streams recompile.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
