"""Enrich events with product category and brand, without dropping or duplicating rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, lit, max_by, xxhash64

from tillroll.operators.dedup import (
    ONE_SECOND_RULE,
    DedupRule,
    deduplicate,
    deduplicate_by,
    deduplicate_by_day,
    repartition_by_day,
    drop_null_times,
)
from tillroll.operators.items import item_versions, unique_items
from tillroll.operators.lookup import (
    fits_broadcast,
    lookup,
    packed_lookup,
    salt_join_inputs,
)
from tillroll.operators.skew import HotKeys, Transform, find_hot_keys, split_by_key_size
from tillroll.schemas import ITEM_ATTRIBUTES, ITEM_COLUMNS
from tillroll.scratch import materialize

VERSIONS_PER_PAGE = 32

_PRODUCT = ["product_id"]


def enrich(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join item attributes onto ``events`` by product, replacing any existing attribute columns.

    The attributes are null if the product ID is null or missing from the catalog.
    """
    events = events.drop(*ITEM_ATTRIBUTES)
    broadcast_join = _broadcast_join(catalog)
    return (
        broadcast_join(events)
        if broadcast_join
        else lookup(events, unique_items(catalog), _PRODUCT, fits=False)
    )


def deduplicate_and_enrich(
    events: DataFrame,
    catalog: DataFrame,
    rule: DedupRule = ONE_SECOND_RULE,
    hot_keys: HotKeys | None = None,
    *,
    watch: Transform = lambda df: df,
    by_day: bool = False,
) -> DataFrame:
    """Compute ``enrich(deduplicate(events), catalog)`` with one shuffle of the events, regardless of catalog size.

    The catalog is broadcast, dictionary-encoded if necessary. If it is still too large, deduplication shuffles and
    sorts by product, salting hot products by event key, and the join reuses that partitioning and sort order.

    ``watch`` is applied to the deduplicated rows before the join, in either one or two DataFrames. Pass the rule's
    ``hot_keys`` if already known. With ``by_day``, the rows and partitioning match :func:`deduplicate_by_day`,
    which needs a second shuffle if the catalog is too large to broadcast.
    """
    events = drop_null_times(events, rule) if by_day else events
    events, items = events.drop(*ITEM_ATTRIBUTES), unique_items(catalog)
    hot_event_keys = find_hot_keys(events, rule.keys) if hot_keys is None else hot_keys
    if broadcast_join := _broadcast_join(catalog):
        return broadcast_join(
            watch(
                (deduplicate_by_day if by_day else deduplicate)(
                    events, rule, hot_event_keys
                )
            )
        )

    def deduplicate_then_join(df: DataFrame) -> DataFrame:
        return lookup(
            watch(deduplicate(df, rule, hot_event_keys)),
            items,
            _PRODUCT,
            skewed_like=events,
            fits=False,
        )

    def deduplicate_in_join_shuffle(df: DataFrame) -> DataFrame:
        hot_products = find_hot_keys(events, _PRODUCT)
        df, salted_items, join_keys = salt_join_inputs(
            df, items, _PRODUCT, hot_products, xxhash64(*rule.keys)
        )
        joined = watch(deduplicate_by(df, join_keys, rule)).join(
            salted_items, join_keys, "left"
        )
        return joined.select(*events.columns, *ITEM_ATTRIBUTES)

    if "product_id" not in rule.keys:
        enriched = deduplicate_then_join(events)
    else:
        enriched = split_by_key_size(
            events,
            hot_event_keys,
            ordinary=deduplicate_in_join_shuffle,
            hot=deduplicate_then_join,
        )
    return repartition_by_day(enriched, rule) if by_day else enriched


def _broadcast_join(catalog: DataFrame) -> Transform | None:
    """Return a transform that broadcast-joins item attributes, or None if even the encoded catalog is too large."""
    items = unique_items(catalog)
    if _can_broadcast_items(catalog):
        return lambda events: lookup(events, items, _PRODUCT, fits=True)
    return packed_lookup(materialize(items), "product_id")


def _can_broadcast_items(catalog: DataFrame) -> bool:
    """Check the raw catalog's size, which bounds the deduplicated size and can be measured without a shuffle."""
    return fits_broadcast(catalog.select(*ITEM_COLUMNS))


def enrich_as_of(
    events: DataFrame,
    catalog: DataFrame,
    updates: DataFrame,
    page_size: int = VERSIONS_PER_PAGE,
) -> DataFrame:
    """Point-in-time join: add the item attributes that were valid at each event's ``event_time``.

    Events with a null timestamp get the original catalog values.

    Joining on product alone would compare every event with every version of its product. Instead,
    versions are indexed in a tree of pages with a fan-out of ``page_size``. Each event descends the
    tree and is compared with at most ``page_size`` candidates per join. Most catalogs need a single
    join, and the upper levels contain only frequently updated products.
    """
    versions = materialize(item_versions(catalog, updates))
    max_versions = versions.agg(F.max("version_no")).first()[0] or 0
    can_broadcast_versions = fits_broadcast(versions)

    def get_page_index(span: int) -> Column:
        return floor((col("version_no") - 1) / span)

    event_time = col("event_time")
    in_period = (isnull("valid_from") | (col("valid_from") <= event_time)) & (
        isnull("valid_to") | event_time.isNull() | (event_time < col("valid_to"))
    )
    join_keys = ["product_id", "_page"]
    base_events = events.drop(*ITEM_ATTRIBUTES)
    paged_events = base_events.withColumn("_page", lit(0).cast("bigint"))
    first_child = col("_page") * page_size

    for span in _page_spans(max_versions, page_size):
        later_child_pages = (
            versions.groupBy(
                "product_id",
                get_page_index(span * page_size).alias("_page"),
                get_page_index(span).alias("_child"),
            )
            .agg(
                F.min("valid_from").alias("valid_from"),
                max_by("valid_to", "version_no").alias("valid_to"),
            )
            .filter(col("_child") > first_child)
        )
        can_broadcast_level = can_broadcast_versions or fits_broadcast(
            later_child_pages
        )
        paged_events = lookup(
            paged_events,
            later_child_pages,
            join_keys,
            where=in_period,
            fits=can_broadcast_level,
        )
        paged_events = paged_events.select(
            *base_events.columns, coalesce("_child", first_child).alias("_page")
        )
        if not can_broadcast_level:
            paged_events = materialize(
                paged_events
            )  # Avoid recomputing this shuffle when the next join samples it.

    paged_versions = versions.withColumn("_page", get_page_index(page_size)).drop(
        "version_no"
    )
    return lookup(
        paged_events,
        paged_versions,
        join_keys,
        where=in_period,
        fits=can_broadcast_versions,
    ).select(*base_events.columns, *ITEM_ATTRIBUTES)


def _page_spans(max_versions: int, page_size: int) -> list[int]:
    """Return the number of versions per page at each level with more than one page, largest first."""
    if page_size < 2:
        raise ValueError("a page holds at least two versions")
    spans = []
    while (span := page_size ** (len(spans) + 1)) < max_versions:
        spans.append(span)
    return spans[::-1]
