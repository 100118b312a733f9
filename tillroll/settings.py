"""Library settings. All are read from the Spark session config and can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tillroll.hotKeyRows"
TASK_ROWS = "spark.tillroll.taskRows"
BROADCAST_BYTES = "spark.tillroll.broadcastBytes"
PENDING_BATCHES = "spark.tillroll.pendingBatches"
DATABASE_CONNECTIONS = "spark.tillroll.database.connections"
DATABASE_URL = "spark.tillroll.database.url"
DATABASE_USER = "spark.tillroll.database.user"
DATABASE_PASSWORD = "spark.tillroll.database.password"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is always split across tasks, regardless of its share of the data."""
    return int(spark.conf.get(HOT_KEY_ROWS, "2000000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for in-memory grouping or sorting."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_max_pending_batches(spark: SparkSession) -> int:
    """Return the maximum number of pending change batches before they are compacted into the table."""
    return int(spark.conf.get(PENDING_BATCHES, "64"))


def get_max_database_connections(spark: SparkSession) -> int:
    """Return the maximum number of tasks that write to a relational database concurrently."""
    return int(spark.conf.get(DATABASE_CONNECTIONS, "8"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd if unset. Snappy, Spark's default, does not compress hexadecimal IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism, 8)


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
