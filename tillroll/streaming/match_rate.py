"""Streaming metrics for feed volume and category match rate per hour of event time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import total
from tillroll.functions.times import utc_hour
from tillroll.operators.items import product_listings
from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.operators.skew import NO_HOT_KEYS
from tillroll.quality.enrichment import with_match_percent
from tillroll.scratch import materialize
from tillroll.sinks.warehouse import Warehouse
from tillroll.streaming.feed import (
    MAX_DELAY,
    StreamOptions,
    start_foreach_batch,
    is_on_time,
)

_COUNT_COLUMNS = ("event_rows", "categorized_rows")


def start_hourly_match_rate(
    feed: DataFrame,
    options: StreamOptions,
    warehouse: Warehouse,
    table: str,
    catalog: DataFrame,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Maintain one row of metrics per UTC hour in ``table``, regardless of arrival order or batch boundaries.

    Each batch's counts are added to the stored totals and committed with the batch name, so replays are
    idempotent. Rows are pre-aggregated by hour and product so that popular products do not skew the join.
    """
    listings_df = materialize(
        product_listings(catalog)
        .filter("categorized")
        .select("product_id", "categorized")
    )
    can_broadcast = fits_broadcast(listings_df)

    def count_events(df: DataFrame) -> DataFrame:
        hour = utc_hour("event_time").alias("hour_start")
        counts_df = (
            df.filter(is_on_time(max_delay))
            .groupBy(hour, "product_id")
            .agg(count("*").alias("event_rows"))
        )
        joined_df = lookup(
            counts_df,
            listings_df,
            ["product_id"],
            skewed_like=NO_HOT_KEYS,
            fits=can_broadcast,
        )
        categorized_count = when(col("categorized"), col("event_rows")).alias(
            "categorized_rows"
        )
        return joined_df.select("hour_start", "event_rows", categorized_count)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse.recover(table)
        if warehouse.notes(table).get("batch") != batch_name:
            existing_df = warehouse.read(table).select("hour_start", *_COUNT_COLUMNS)
            warehouse.replace(
                table,
                _aggregate_by_hour(existing_df.unionByName(count_events(batch_df))),
                notes={"batch": batch_name},
            )

    warehouse.ensure(table, _aggregate_by_hour(count_events(feed)))
    return start_foreach_batch(feed, options, process_batch)


def _aggregate_by_hour(df: DataFrame) -> DataFrame:
    return with_match_percent(
        df.groupBy("hour_start").agg(
            *(total(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
