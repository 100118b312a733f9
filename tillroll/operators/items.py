"""Deduplicate the item catalog, apply updates and build its version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.operators.ordered import LookBack, apply_per_key, previous, sum_before
from tillroll.operators.ranking import first_per_key
from tillroll.schemas import ITEM_ATTRIBUTES, ITEM_COLUMNS

_MIN_TIME_SENTINEL = -(2**63 - 1)


def _preference_order() -> list[Column]:
    """Return the tiebreak order for a product's rows. Nulls sort last, so rows with a category are preferred."""
    return [asc_nulls_last(name) for name in ITEM_ATTRIBUTES]


def unique_items(catalog: DataFrame) -> DataFrame:
    """Deterministically select one catalog row per product. Values from different rows are never merged."""
    return first_per_key(
        catalog.select(*ITEM_COLUMNS), ["product_id"], _preference_order()
    )


def coalesce_items(catalog: DataFrame) -> DataFrame:
    """Like :func:`unique_items`, but fill a null attribute if the product's other rows agree on one value.

    Rows that conflict with any value in the selected row are ignored, so a code is never taken from a row
    in another category. ``filled_values`` counts the filled attributes. Null product IDs are dropped.
    """
    selected = unique_items(catalog).filter(isnotnull("product_id"))
    candidates = catalog.select("product_id", struct(*ITEM_ATTRIBUTES).alias("other"))
    candidate = col("other")
    has_conflict = coalesce(
        greatest(*(col(name) != candidate[name] for name in ITEM_ATTRIBUTES)),
        lit(False),
    )
    consensus_cols = (
        when(
            F.min(candidate[name]) == F.max(candidate[name]), F.min(candidate[name])
        ).alias(f"agreed_{name}")
        for name in ITEM_ATTRIBUTES
    )
    joined = lookup(
        candidates.filter(isnotnull("product_id")),
        selected,
        ["product_id"],
        fits=fits_broadcast(candidates),
    )
    items = joined.filter(~has_conflict).groupBy(*ITEM_COLUMNS).agg(*consensus_cols)
    filled_count = sum(
        (isnull(name) & isnotnull(f"agreed_{name}")).cast("int")
        for name in ITEM_ATTRIBUTES
    )
    coalesced_cols = (
        coalesce(name, f"agreed_{name}").alias(name) for name in ITEM_ATTRIBUTES
    )
    return items.select(
        "product_id", *coalesced_cols, filled_count.alias("filled_values")
    )


def catalog_as_updates(catalog: DataFrame) -> DataFrame:
    """Convert the catalog to the update schema. Its null ``updated_at`` counts as older than any real update."""
    return catalog.select(
        *ITEM_COLUMNS, lit(None).cast("timestamp").alias("updated_at")
    )


def latest_items(updates: DataFrame) -> DataFrame:
    """Return the latest update for each product, including its null attributes. Null product IDs are dropped."""
    latest_first = [desc_nulls_last("updated_at"), *_preference_order()]
    return first_per_key(
        updates.filter(col("product_id").isNotNull()), ["product_id"], latest_first
    )


def current_items(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per product after applying all ``updates``."""
    return latest_items(catalog_as_updates(catalog).unionByName(updates))


def item_versions(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each product's numbered SCD Type 2 versions, valid over [``valid_from``, ``valid_to``).

    The catalog row is the first version and has a null ``valid_from``; the latest has a null ``valid_to``.
    No-op updates create no version, and only one update is kept per product and timestamp.
    """
    product_key = ["product_id"]
    attributes = struct(*ITEM_ATTRIBUTES)

    def build_versions(df: DataFrame, look_back: LookBack) -> DataFrame:
        df = first_per_key(df, [*product_key, "oldest_first"], _preference_order())
        df = look_back(df, product_key, ["oldest_first"], before=previous(attributes))
        df = df.filter(~attributes.eqNullSafe(col("before"))).drop("before")
        df = look_back(df, product_key, ["oldest_first"], older=sum_before(lit(1)))
        df = df.withColumn("newest_first", -col("oldest_first"))
        return look_back(
            df, product_key, ["newest_first"], valid_to=previous(col("updated_at"))
        )

    changelog = (
        catalog_as_updates(catalog)
        .unionByName(updates)
        .filter(col("product_id").isNotNull())
        .withColumn(
            "oldest_first", coalesce(unix_micros("updated_at"), lit(_MIN_TIME_SENTINEL))
        )
    )
    return apply_per_key(changelog, product_key, build_versions).select(
        "product_id",
        (coalesce("older", lit(0)) + 1).cast("int").alias("version_no"),
        *ITEM_ATTRIBUTES,
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


def product_listings(catalog: DataFrame) -> DataFrame:
    """Return each catalog product's row count (``catalog_rows``) and whether any of its rows has a category."""
    listings = catalog.filter(col("product_id").isNotNull())
    return listings.groupBy("product_id").agg(
        count("*").alias("catalog_rows"),
        (count("category_id") > 0).alias("categorized"),
    )
