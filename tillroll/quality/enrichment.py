"""Measure catalog coverage of events and validate enriched tables."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tillroll.functions.measures import sum_money, percent, total
from tillroll.operators.items import product_listings
from tillroll.schemas import ITEM_ATTRIBUTES, ITEM_COLUMNS, PURCHASE

SAMPLE_ROWS = 5


@dataclass(frozen=True)
class EnrichmentAudit:
    """Result of a table's enrichment audit. ``examples`` holds a few categorized rows, as JSON."""

    column_names: str
    missing_columns: str
    event_rows: int
    categorized_rows: int
    match_percent: Decimal
    passed: bool
    examples: tuple[str, ...]


def with_match_percent(counts_df: DataFrame) -> DataFrame:
    """Add ``match_percent``, the percentage of events with a category. Matching a catalog row is not enough."""
    return counts_df.withColumn(
        "match_percent", percent(col("categorized_rows"), col("event_rows"))
    )


def _traffic_by_product(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate events per product, then join to the catalog. Aggregating first avoids join skew."""
    purchase_price = when(col("event_type") == PURCHASE, col("price"))
    traffic_df = events.groupBy("product_id").agg(
        F.count("*").alias("event_rows"),
        sum_money(purchase_price).alias("purchase_total"),
    )
    return traffic_df.join(product_listings(catalog), "product_id", "left")


def match_rate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row counting the events that match the catalog and those that would get a category."""
    event_count = col("event_rows")
    counts_df = _traffic_by_product(events, catalog).agg(
        total(event_count).alias("event_rows"),
        total(when(isnotnull("catalog_rows"), event_count)).alias("listed_rows"),
        total(when(col("categorized"), event_count)).alias("categorized_rows"),
    )
    return with_match_percent(counts_df)


def products_without_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the products whose events get no category, with the ``reason``, event count and purchase total."""
    reason = (
        when(isnull("product_id"), "no_product")
        .when(isnull("catalog_rows"), "not_listed")
        .when(~col("categorized"), "no_category")
    )
    return (
        _traffic_by_product(events, catalog)
        .select("product_id", reason.alias("reason"), "event_rows", "purchase_total")
        .filter(isnotnull("reason"))
    )


def conflicting_products(catalog: DataFrame) -> DataFrame:
    """Return products with inconsistent rows: ``conflict`` if non-null values differ, otherwise ``sparse``."""
    distinct_counts = {f"{name}s": count_distinct(name) for name in ITEM_ATTRIBUTES}
    return (
        catalog.filter(isnotnull("product_id"))
        .groupBy(*ITEM_COLUMNS)
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variants"),
            *(count.alias(name) for name, count in distinct_counts.items()),
        )
        .filter(col("variants") > 1)
        .withColumn(
            "kind", when(greatest(*distinct_counts) > 1, "conflict").otherwise("sparse")
        )
    )


def enrichment_verdict(table: DataFrame) -> DataFrame:
    """Return a one-row audit summary. A table passes if it has all item columns and at least one categorized row."""
    missing_columns = [name for name in ITEM_ATTRIBUTES if name not in table.columns]
    category = lit(None) if "category_id" in missing_columns else col("category_id")
    counts_df = table.agg(
        F.count("*").alias("event_rows"), F.count(category).alias("categorized_rows")
    )
    return with_match_percent(counts_df).select(
        lit(",".join(table.columns)).alias("column_names"),
        lit(",".join(missing_columns)).alias("missing_columns"),
        "*",
        (lit(not missing_columns) & (col("categorized_rows") > 0)).alias("passed"),
    )


def categorized_sample(enriched_df: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return up to ``limit`` arbitrary categorized rows as a spot check. The scan stops once they are found."""
    return enriched_df.filter(isnotnull("category_id")).limit(limit)


def audit_enrichment(table: DataFrame) -> EnrichmentAudit:
    """Eagerly run :func:`enrichment_verdict` and collect a few sample rows."""
    summary = enrichment_verdict(table).first()
    examples = []
    if summary.categorized_rows:
        examples = categorized_sample(table).select(to_json(struct("*"))).collect()
    return EnrichmentAudit(
        **summary.asDict(), examples=tuple(row[0] for row in examples)
    )


def changed_products(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the products whose item columns differ between two enrichments of the same events."""

    def count_by_product(table: DataFrame, prefix: str) -> DataFrame:
        counts_df = table.filter(isnotnull("product_id")).groupBy(*ITEM_COLUMNS).count()
        return counts_df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in (*ITEM_ATTRIBUTES, "count")}
        )

    old_columns, new_columns = (
        [f"{prefix}_{name}" for name in ITEM_ATTRIBUTES] for prefix in ("old", "new")
    )
    return (
        count_by_product(old_df, "old")
        .join(count_by_product(new_df, "new"), "product_id")
        .filter(struct(*old_columns) != struct(*new_columns))
        .select(
            "product_id",
            col("new_count").alias("event_rows"),
            *old_columns,
            *new_columns,
        )
    )
