"""Streaming jobs that keep the event and item tables up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.items import unique_items
from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.plans.incremental import CleanEventTable
from tillroll.plans.item_table import ItemTable
from tillroll.scratch import materialize
from tillroll.sinks.warehouse import Warehouse
from tillroll.streaming.feed import StreamOptions, start_foreach_batch


def start_enrichment(
    feed: DataFrame,
    options: StreamOptions,
    warehouse: Warehouse,
    table: str,
    catalog: DataFrame,
) -> StreamingQuery:
    """Enrich each feed row with its product's category and brand, and append it to ``table`` exactly once.

    The catalog is deduplicated to one row per product at stream startup, not on every batch.
    """
    items_df = materialize(unique_items(catalog))
    can_broadcast = fits_broadcast(items_df)

    def enrich(df: DataFrame) -> DataFrame:
        return lookup(df, items_df, ["product_id"], fits=can_broadcast)

    warehouse.ensure_batched(table, enrich(feed))
    return start_foreach_batch(
        feed,
        options,
        lambda df, batch_name: warehouse.append_batch(table, enrich(df), batch_name),
    )


def start_clean_events(
    feed: DataFrame, options: StreamOptions, table: CleanEventTable
) -> StreamingQuery:
    """Merge each batch into the clean events table. Late rows are always accepted, and only changes are written."""
    table.index_sources()
    return start_foreach_batch(
        feed, options, lambda df, _batch_name: table.merge(df, defer=True)
    )


def start_item_upserts(
    edits: DataFrame, options: StreamOptions, table: ItemTable
) -> StreamingQuery:
    """Upsert each batch of catalog updates. An older update never overwrites a newer one."""
    return start_foreach_batch(
        edits, options, lambda df, _batch_name: table.upsert(df, defer=True)
    )
