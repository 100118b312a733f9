"""Helpers for running Python UDFs on Arrow batches with a byte size limit."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

MAX_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit, unless one is already configured.

    Several copies of a batch are held off-heap at once. With long texts and Spark's default batch size,
    that adds up to hundreds of megabytes per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def arrow_batch_udf(return_type: str) -> Callable:
    """Limit the active session's Arrow batch size and return an Arrow UDF decorator."""
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(return_type)
