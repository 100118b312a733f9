"""Streaming queries. Each replays recorded data through a streaming job and returns the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.customers import CUSTOMERS, ITEMS
from tillroll.plans.incremental import CleanEventTable
from tillroll.plans.item_table import ItemTable
from tillroll.queries.inputs import (
    EVENT_FOLDER,
    MONTHS,
    landing_archive,
    create_shop_warehouse,
)
from tillroll.schemas import EVENT_COLUMNS
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.dataset import ShopData
from tillroll.streaming.files import start_file_ingest
from tillroll.streaming.match_rate import start_hourly_match_rate
from tillroll.streaming.replay import replay_feed, replay_folder
from tillroll.streaming.runs import LAST_DAY, start_deduplication, start_visits
from tillroll.streaming.tables import (
    start_clean_events,
    start_enrichment,
    start_item_upserts,
)


def stream_ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files as they arrive, loading each valid line once."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(start_file_ingest, warehouse=warehouse, table="events")
    replay_folder(landing_archive(spark, data_dir), EVENT_FOLDER, start_query)
    return warehouse.read("events")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates (within one second) from the feed, handling out-of-order events."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(start_deduplication, warehouse=warehouse, table="events")
    replay_feed(ShopData(spark, data_dir).arrivals(), "received_at", start_query)
    return warehouse.read("events").select(*EVENT_COLUMNS)


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every event in the feed with product category and brand."""
    data = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    start_query = partial(
        start_enrichment, warehouse=warehouse, table="events", catalog=data.catalog()
    )
    replay_feed(data.arrivals(), "received_at", start_query)
    return warehouse.read("events")


def stream_customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the deduplicated, enriched ``customers`` table from the feed, including late events."""
    table = CleanEventTable(create_shop_warehouse(spark, data_dir), CUSTOMERS)
    table.build(MONTHS, ITEMS)
    replay_feed(
        ShopData(spark, data_dir).arrivals(),
        "received_at",
        partial(start_clean_events, table=table),
    )
    return table.read()


def stream_hourly_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's volume and category match rate per hour of event time."""
    data = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    start_query = partial(
        start_hourly_match_rate,
        warehouse=warehouse,
        table="hours",
        catalog=data.catalog(),
    )
    replay_feed(data.arrivals(), "received_at", start_query)
    return warehouse.read("hours")


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into user visits separated by more than 30 minutes of inactivity."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(start_visits, warehouse=warehouse, table="visits")
    replay_feed(ShopData(spark, data_dir).arrivals(), "received_at", start_query)
    return warehouse.read("visits").drop(LAST_DAY)


def stream_upsert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of catalog updates into the item table."""
    data = ShopData(spark, data_dir)
    table = ItemTable(Warehouse.scratch(spark), "current_items")
    table.build(data.catalog())
    replay_feed(data.updates(), "updated_at", partial(start_item_upserts, table=table))
    return table.read()
