"""Shared streaming helpers: reading a feed, running a ``foreachBatch`` sink, and detecting late data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.times import gap_micros, to_micros
from tillroll.scratch import scratch_scope

MAX_DELAY = timedelta(hours=24)
FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` or its subdirectories, oldest file first.

    A backlog is processed in batches of ``files_per_batch``. No job's result depends on batch boundaries.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Moved files keep their modification time, and by default Spark ignores files older than a week.
    return reader.option("maxFileAge", "36500d").parquet(
        folder, recursiveFileLookup=True
    )


def is_on_time(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return a predicate for rows received at most ``max_delay`` after their event time (false for null times).

    Each row is evaluated independently. Unlike a watermark, this does not depend on batch boundaries,
    and a future-dated row cannot make other rows late.
    """
    return coalesce(
        gap_micros("received_at", "event_time") <= to_micros(max_delay), lit(False)
    )


def start_foreach_batch(
    df: DataFrame, options: StreamOptions, sink: Callable[[DataFrame, str], None]
) -> StreamingQuery:
    """Start a query that calls ``sink(batch_df, batch_name)`` per micro-batch. The sink must be idempotent.

    Batch names are unique across queries and stay the same when a batch is replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            sink(batch_df, f"{query_id}-{batch_id}")

    return options.writer(df).foreachBatch(process_batch).start()
