"""Queries for the item catalog, catalog updates and event enrichment coverage."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.frames import union_with_source
from tillroll.operators.enrich import enrich, enrich_as_of
from tillroll.operators.items import coalesce_items, item_versions, unique_items
from tillroll.plans.item_table import ItemTable
from tillroll.quality import enrichment
from tillroll.quality.row_counts import reconcile_joins
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.dataset import ShopData


def one_item_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by deterministically selecting one row per product."""
    return unique_items(ShopData(spark, data_dir).catalog())


def complete_sparse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, filling nulls from its other catalog rows where their values agree."""
    return coalesce_items(ShopData(spark, data_dir).catalog())


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with conflicting catalog rows, where the row selected affects the result."""
    return enrichment.conflicting_products(ShopData(spark, data_dir).catalog())


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all monthly events with product category and brand, without writing a table."""
    data = ShopData(spark, data_dir)
    return enrich(data.events(), data.catalog())


def sample_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary enriched events that have a category, as a spot check."""
    return enrichment.categorized_sample(enrich_left_join(spark, data_dir))


def enrichment_audit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check events for the item columns and at least one categorized row, before and after enrichment."""
    tables = {
        "customers_old": ShopData(spark, data_dir).events(),
        "customers": enrich_left_join(spark, data_dir),
    }
    audit_results = {
        name: enrichment.enrichment_verdict(df) for name, df in tables.items()
    }
    return union_with_source(audit_results, "table_name").drop(
        "event_rows", "match_percent"
    )


def category_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of events that match a category in the catalog."""
    data = ShopData(spark, data_dir)
    return enrichment.match_rate(data.events(), data.catalog())


def uncategorized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no category after enrichment, along with the reason, traffic and revenue."""
    data = ShopData(spark, data_dir)
    return enrichment.products_without_category(data.events(), data.catalog())


def reconcile_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether joining events to the raw or deduplicated catalog would cause fan-out."""
    data = ShopData(spark, data_dir)
    catalogs = {"raw": data.catalog(), "unique": unique_items(data.catalog())}
    return reconcile_joins(data.events(), catalogs, "product_id", "catalog_form")


def upsert_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the item table and return each product marked inserted, updated or unchanged."""
    data = ShopData(spark, data_dir)
    table = ItemTable(Warehouse.scratch(spark), "current_items")
    table.build(data.catalog())
    return table.upsert_with_outcomes(data.updates())


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category and brand history with validity intervals (SCD Type 2)."""
    data = ShopData(spark, data_dir)
    return item_versions(data.catalog(), data.updates())


def enrich_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all monthly events with product category and brand as of the event time."""
    data = ShopData(spark, data_dir)
    return enrich_as_of(data.events(), data.catalog(), data.updates())
