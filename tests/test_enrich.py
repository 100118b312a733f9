import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.odd_data import generate_edge_case_events
from tests.rows import timestamp_at, collect_row_counts, event, events, items
from tillroll.frames import create_local_df
from tillroll.operators.dedup import ONE_SECOND_RULE, DedupRule, deduplicate
from tillroll.operators.enrich import deduplicate_and_enrich, enrich, enrich_as_of
from tillroll.quality.enrichment import audit_enrichment
from tillroll.schemas import (
    EVENT_COLUMNS,
    ITEM_ATTRIBUTES,
    ITEM_COLUMNS,
    ITEM_UPDATE_SCHEMA,
)

CATALOG = [
    (1, 10, "a", "x"),
    (1, 10, "a", "x"),
    (2, 20, "b", "z"),
    (2, 20, "b", "y"),
    (3, 30, None, "x"),
    (3, 30, "c", None),
    (4, None, None, "x"),
    (None, 60, "d", "w"),
]
PRODUCTS = [1, 2, 3, 4, 5, None]


@pytest.fixture
def one_event_per_product(spark):
    return events(spark, (event(0, product=product) for product in PRODUCTS))


def test_each_event_takes_all_attributes_from_one_catalog_row(
    spark, one_event_per_product, at_any_size
):
    enriched_df = enrich(one_event_per_product, items(spark, *CATALOG))
    assert enriched_df.columns == [*EVENT_COLUMNS, *ITEM_ATTRIBUTES]
    assert collect_row_counts(enriched_df.select(*ITEM_COLUMNS)) == Counter(
        [
            (1, 10, "a", "x"),
            (2, 20, "b", "y"),
            (3, 30, "c", None),
            (4, None, None, "x"),
            (5, None, None, None),
            (None, None, None, None),
        ]
    )


def test_repeated_enrichment_overwrites_item_columns(spark, one_event_per_product):
    new_catalog_df = items(spark, (5, 50, "e", "v"))
    reenriched_df = enrich(
        enrich(one_event_per_product, items(spark, *CATALOG)), new_catalog_df
    )
    assert collect_row_counts(reenriched_df) == collect_row_counts(
        enrich(one_event_per_product, new_catalog_df)
    )


@pytest.mark.parametrize("rule", [ONE_SECOND_RULE, DedupRule(keys=("user_id",))])
def test_deduplicate_and_enrich_matches_sequential_steps_with_int32_product_ids(
    spark, as_if_huge, rule
):
    events_df = events(spark, generate_edge_case_events(random.Random(3), 200))
    events_df = events_df.withColumn("product_id", col("product_id").try_cast("int"))
    catalog_df = items(spark, *CATALOG, (2**32 + 5, 70, "beyond", "32 bits"))
    combined_df = deduplicate_and_enrich(events_df, catalog_df, rule)
    sequential_df = enrich(deduplicate(events_df, rule), catalog_df)
    assert combined_df.dtypes == sequential_df.dtypes
    assert collect_row_counts(combined_df) == collect_row_counts(sequential_df)


@pytest.mark.parametrize("page_size", [2, 5, 64])
def test_as_of_join_selects_version_at_event_time_from_long_history(
    spark, at_any_size, page_size
):
    updates_df = create_local_df(
        spark,
        ((1, n, None, None, timestamp_at(10 * n)) for n in range(1, 31)),
        ITEM_UPDATE_SCHEMA,
    )
    events_df = events(
        spark,
        [event(None, user=0), *(event(second, user=second) for second in range(320))],
    )
    enriched_df = enrich_as_of(
        events_df, items(spark, (1, 0, None, None)), updates_df, page_size
    )
    expected = [(0, 0), *((second, min(second // 10, 30)) for second in range(320))]
    assert collect_row_counts(enriched_df.select("user_id", "category_id")) == Counter(
        expected
    )


def test_match_rate_counts_categorized_rows_not_join_matches(
    spark, one_event_per_product
):
    audit = audit_enrichment(enrich(one_event_per_product, items(spark, *CATALOG)))
    assert (audit.event_rows, audit.categorized_rows, audit.match_percent) == (6, 3, 50)
    assert audit.passed and len(audit.examples) == 3


def test_audit_fails_without_item_columns_or_categories(spark, one_event_per_product):
    unenriched_audit = audit_enrichment(one_event_per_product)
    assert (
        not unenriched_audit.passed
        and unenriched_audit.missing_columns == "category_id,category_code,brand"
    )
    assert not audit_enrichment(enrich(one_event_per_product, items(spark))).passed
