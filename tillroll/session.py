"""SparkSession factory with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.app.name": "tillroll",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``overrides`` take precedence over the defaults above."""
    spark = SparkSession.builder.config(
        map={**_STARTUP_CONFIG, **(overrides or {})}
    ).getOrCreate()
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
