"""Replay recorded data through a streaming job to backfill its tables or test a change.

The data is delivered in chunks. For each chunk, the job restarts from its checkpoint and
stops once it has caught up, as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.filesystem import FileSystem
from tillroll.operators.ordered import quantile_block
from tillroll.scratch import create_scratch_folder
from tillroll.sources.landing import LandingArchive
from tillroll.streaming.feed import StreamOptions, read_feed

NUM_CHUNKS = 2


def replay_feed(
    df: DataFrame,
    order_column: str,
    start_query: Callable[[DataFrame, StreamOptions], StreamingQuery],
    num_chunks: int = NUM_CHUNKS,
) -> None:
    """Replay ``df`` through ``start_query(feed, options)`` in chunks ordered by ``order_column``."""
    spark = df.sparkSession
    fs = FileSystem(spark)
    scratch_dir = create_scratch_folder(spark)
    staging_dir = f"{scratch_dir}/recorded"
    input_dir = f"{scratch_dir}/inbox"
    chunked_df = df.withColumn(
        "instalment", quantile_block(df, [order_column], num_chunks)
    )
    chunked_df.write.partitionBy("instalment").parquet(staging_dir)

    fs.make_folder(input_dir)
    for chunk_index in range(num_chunks):
        if fs.exists(chunk_dir := f"{staging_dir}/instalment={chunk_index}"):
            fs.move(chunk_dir, f"{input_dir}/{chunk_index}")
        start_query(
            read_feed(spark, input_dir, df.schema),
            StreamOptions(f"{scratch_dir}/checkpoint"),
        ).awaitTermination()


def replay_folder(
    archive: LandingArchive,
    folder: str,
    start_query: Callable[[str, StreamOptions], StreamingQuery],
    num_chunks: int = NUM_CHUNKS,
) -> None:
    """Replay an archived ``folder`` through ``start_query(input_dir, options)`` in chunks of whole files."""
    fs = FileSystem(archive.spark)
    scratch_dir = create_scratch_folder(archive.spark)
    staging_dir = f"{archive.restore(folder)}/{folder}"
    input_dir = f"{scratch_dir}/inbox"
    file_names = [entry.name for entry in fs.list(staging_dir)]

    fs.make_folder(input_dir)
    for chunk_index in range(num_chunks):
        for file_name in file_names[chunk_index::num_chunks]:
            fs.move(f"{staging_dir}/{file_name}", f"{input_dir}/{file_name}")
        start_query(
            input_dir, StreamOptions(f"{scratch_dir}/checkpoint")
        ).awaitTermination()
