"""Test the reports on small inputs against hand-computed results."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tests.odd_data import ITEM_HEADER, UUID
from tests.rows import (
    SECONDS_PER_DAY,
    timestamp_at,
    event,
    events,
    events_at,
    items,
    make_csv_line,
    write_csv,
)
from tillroll.analytics import products, sales, sessions, shoppers
from tillroll.frames import create_local_df
from tillroll.operators.items import coalesce_items
from tillroll.quality import anomalies, duplicate_causes, files, profile
from tillroll.quality.enrichment import conflicting_products
from tillroll.schemas import ARRIVAL_SCHEMA
from tillroll.sources.csv_files import read_text
from tillroll.sources.csv_parser import EVENT_FILE_SCHEMA

OCTOBER = date(2022, 10, 1)
NOVEMBER = date(2022, 11, 1)


def assert_rows(report_df: DataFrame, columns: str, *expected: tuple) -> None:
    actual = report_df.select(*columns.split()).toArrow().to_pylist()
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def date_at(day_offset: int) -> date:
    return NOVEMBER + timedelta(day_offset)


def make_purchase(seconds: float, price: str | None, **columns) -> tuple:
    return event(seconds, kind="purchase", price=price, **columns)


def make_sessions(spark, *session_specs: str, product: int = 1) -> DataFrame:
    """Build events for one session per spec string, such as ``"view@0 cart@5"``."""
    parsed_steps = (
        (str(index), *step.split("@"))
        for index, spec in enumerate(session_specs)
        for step in spec.split()
    )
    return events(
        spark,
        (
            event(int(second), event_type, product, session=session)
            for session, event_type, second in parsed_steps
        ),
    )


def test_type_shares_count_deduplicated_events_per_month(spark):
    events_df = events(
        spark,
        [
            event(-9),
            event(0),
            event(1),
            event(9),
            event(0, "cart"),
            event(0, None),
            event(None),
        ],
    )
    november_rows = (
        (NOVEMBER, "view", 2, 0.5),
        (NOVEMBER, "cart", 1, 0.25),
        (NOVEMBER, None, 1, 0.25),
    )
    expected = (OCTOBER, "view", 1, 1), *november_rows
    assert_rows(
        sales.monthly_type_shares(events_df),
        "event_month event_type event_count share",
        *expected,
    )


def test_duplicate_across_midnight_counts_only_toward_raw_revenue(spark):
    rows = [
        make_purchase(-0.5, "10"),
        make_purchase(0, "10"),
        make_purchase(SECONDS_PER_DAY, "5", user=None),
        make_purchase(SECONDS_PER_DAY, None),
        event(SECONDS_PER_DAY),
    ]
    columns = "event_day purchases buyers revenue raw_revenue running_revenue"
    expected = (
        (date_at(-1), 1, 1, 10, 10, 10),
        (date_at(0), 0, 0, 0, 10, 10),
        (date_at(1), 2, 1, 5, 5, 15),
    )
    assert_rows(sales.revenue_by_day(events(spark, rows)), columns, *expected)


def test_categories_roll_up_and_brand_ties_break_by_name(spark):
    catalog_df = items(
        spark, (1, 1, "a.b", "zeta"), (2, 2, "a.c", "alpha"), (3, 3, None, None)
    )
    events_df = events(
        spark,
        [make_purchase(0, "4", product=product_id) for product_id in (1, 1, 2, 3, 4)],
    )
    expected_levels = (
        ("a", 1, 2, 1, 8),
        ("a.b", 2, 1, 1, 4),
        ("a.c", 2, 1, 1, 4),
        (None, 0, 2, 1, 8),
    )
    assert_rows(
        sales.revenue_by_category_path(events_df, catalog_df),
        "category_path depth purchases buyers revenue",
        *expected_levels,
    )
    assert_rows(
        sales.best_brands(events_df, catalog_df, 5),
        "brand_rank brand revenue",
        (1, "alpha", 4),
        (2, "zeta", 4),
    )


def test_funnel_step_counts_only_at_or_after_previous_step(spark):
    events_df = make_sessions(
        spark,
        "view@0 cart@0 purchase@0",
        "view@0 purchase@5 cart@9",
        "cart@0 view@5 purchase@9",
        "cart@0",
    )
    funnel_df = sessions.purchase_funnel(
        events_df.union(make_sessions(spark, "view@0", product=2)),
        items(spark, (1, 10, "a", "x")),
    )
    assert_rows(
        funnel_df,
        "category_id viewed carted purchased conversion",
        (10, 3, 2, 1, 1 / 3),
        (None, 1, 0, 0, 0),
    )


def test_carts_are_classified_as_purchased_removed_or_abandoned(spark):
    purchased = "cart@0 remove_from_cart@5 purchase@9"
    removed = "cart@0 remove_from_cart@0"
    events_df = make_sessions(
        spark,
        purchased,
        removed,
        "cart@0 remove_from_cart@5 cart@9",
        "purchase@0 cart@5",
        "purchase@0",
    )
    columns = "carted purchased removed abandoned abandoned_value"
    assert_rows(
        sessions.cart_outcomes(events_df), columns, (4, 1, 1, 2, Decimal("19.98"))
    )


def test_cohorts_start_on_mondays_and_skip_inactive_weeks(spark):
    user_days = [(1, 0), (1, 5), (1, 14), (2, -1), (3, 6), (None, 0)]
    report_df = shoppers.weekly_retention(
        events(
            spark, (event(day * SECONDS_PER_DAY, user=user) for user, day in user_days)
        )
    )
    expected = (date_at(-1), 0, 2, 1), (date_at(-1), 2, 1, 0.5), (date_at(6), 0, 1, 1)
    assert_rows(report_df, "cohort_week weeks_later active_users retention", *expected)


def test_reverted_price_starts_new_period_and_lowest_price_per_timestamp_is_used(spark):
    observations = [
        (0, "5"),
        (10, "5"),
        (10, "9"),
        (20, "7"),
        (25, None),
        (30, "5"),
        (None, "1"),
    ]
    report_df = products.product_price_history(
        events(spark, (event(second, price=price) for second, price in observations))
    )
    expected = (
        (timestamp_at(0), timestamp_at(10), 5, None),
        (timestamp_at(20), timestamp_at(20), 7, 5),
        (timestamp_at(30), timestamp_at(30), 5, 7),
    )
    assert_rows(report_df, "first_time last_time price previous_price", *expected)


def test_bursts_and_tolerance_sweep_group_duplicates_transitively(spark):
    events_df = events_at(spark, 0, 0, 1, 2, 3.5, 9, 9)
    assert_rows(
        duplicate_causes.find_duplicate_bursts(events_df),
        "first_time last_time row_count",
        (timestamp_at(0), timestamp_at(2), 4),
        (timestamp_at(9), timestamp_at(9), 2),
    )
    sweep_df = duplicate_causes.tolerance_sweep(events_df, [0, 1, 2, 6])
    assert_rows(
        sweep_df,
        "tolerance_seconds rows_kept rows_removed",
        (0, 5, 2),
        (1, 3, 4),
        (2, 2, 5),
        (6, 1, 6),
    )


def test_cross_table_duplicates_exclude_duplicates_within_one_table(spark):
    tables = {
        "oct": events_at(spark, -1, 50, 100),
        "nov": events_at(spark, 0, 1, 50, 99.5, 200, 200),
    }
    expected = (
        ("nov", timestamp_at(0)),
        ("nov", timestamp_at(50)),
        ("oct", timestamp_at(100)),
    )
    assert_rows(
        duplicate_causes.cross_table_duplicates(tables),
        "source_table event_time",
        *expected,
    )


def test_profile_counts_nulls_separately_and_includes_empty_tables(spark):
    populated_df = events(
        spark, (event(0, user=user) for user in (1, 1, 2, None, None, None))
    )
    tables = {"full": populated_df, "empty": events_at(spark)}
    columns = "source_table row_count null_rows distinct_values top_value_rows"
    assert_rows(
        profile.column_profile(tables, ["user_id"]),
        columns,
        ("full", 6, 3, 2, 2),
        ("empty", 0, 0, 0, 0),
    )


def test_each_delay_falls_in_one_bucket_with_inclusive_upper_bound(spark):
    offsets = [None, 1, 0, -3600, -3600.5, -SECONDS_PER_DAY, -SECONDS_PER_DAY - 0.5]
    arrivals_df = create_local_df(
        spark, ((*event(second), timestamp_at(0)) for second in offsets), ARRIVAL_SCHEMA
    )
    columns = "received_day row_count untimed_rows early_rows hour_rows day_rows later_rows resent_rows"
    assert_rows(
        profile.arrival_delays(arrivals_df, events_at(spark, None, 0, 0)),
        columns,
        (date_at(0), 7, 1, 1, 2, 2, 1, 2),
    )


def test_exact_duplicate_items_are_not_conflicts(spark):
    base_rows = [(product, 1, "a", "x") for product in (1, 2, 3)]
    catalog_df = items(
        spark, *base_rows, (1, 1, "a", "x"), (2, 1, "a", None), (3, 2, "a", "x")
    )
    assert_rows(
        conflicting_products(catalog_df),
        "product_id variants kind",
        (2, 2, "sparse"),
        (3, 2, "conflict"),
    )


def test_item_nulls_are_filled_only_from_non_conflicting_rows(spark):
    catalog_df = items(
        spark,
        *[(1, 10, None, None), (1, 20, "other.category", "other brand")],
        *[
            (2, 10, None, None),
            (2, None, "a", "x"),
            (2, None, "a", "y"),
            (2, 20, "b", None),
        ],
        *[(3, 10, "a", None), (3, 10, None, "x")],
        *[(4, None, None, None), (None, 10, "a", "x")],
    )
    expected = (
        (1, 10, None, None, 0),
        (2, 10, "a", None, 1),
        (3, 10, "a", "x", 1),
        (4, None, None, None, 0),
    )
    assert_rows(
        coalesce_items(catalog_df),
        "product_id category_id category_code brand filled_values",
        *expected,
    )


def test_flags_missing_and_doubled_days_without_extending_calendar_to_outlier_date(
    spark,
):
    daily_counts = {day: 20 + day % 7 for day in range(60) if not 5 <= day < 15} | {
        50: 5,
        55: 90,
        4000: 1,
    }
    doubled_days = range(20, 35)
    rows = [
        event(day * SECONDS_PER_DAY + 9 * i)
        for day, row_count in daily_counts.items()
        for i in [*range(row_count)] * (1 + (day in doubled_days))
    ]
    report_df = anomalies.daily_volumes(events(spark, [*rows, event(None)]))
    flagged_days = dict.fromkeys(range(5, 15), "missing") | dict.fromkeys(
        doubled_days, "doubled"
    )
    verdicts = (
        dict.fromkeys(range(60), "normal")
        | flagged_days
        | {50: "low", 55: "high", 4000: "low"}
    )
    assert_rows(
        report_df,
        "event_day verdict",
        *((date_at(day), verdict) for day, verdict in verdicts.items()),
    )
    assert_rows(
        report_df.filter("verdict = 'missing'"),
        "event_rows usual_rows",
        *[(0, 22.5)] * 10,
    )


def test_price_outliers_are_non_positive_or_off_by_more_than_10x(spark):
    prices = ["5", "5", "0", "0", "0", "50", "50.01", "0.50", "0.49", None]
    report_df = anomalies.price_outliers(
        events(spark, (event(0, price=price) for price in prices))
    )
    expected = (
        (0, 5, "not_positive"),
        (Decimal("50.01"), 5, "too_high"),
        (Decimal("0.49"), 5, "too_low"),
    )
    assert_rows(report_df, "price usual_price reason", *expected)


def test_spelling_variants_include_case_and_any_whitespace_padding(spark):
    variants = ["VIEW", " view", "view\t", "\nview\r\n", "view\N{NO-BREAK SPACE}"]
    events_df = events(
        spark,
        (
            event(0, event_type)
            for event_type in ["view", "view", "vi ew", None, *variants]
        ),
    )
    report_df = anomalies.find_spelling_variants(events_df, "event_type")
    assert_rows(
        report_df,
        "spelling usual_spelling",
        *((variant, "view") for variant in variants),
    )


def test_reconciliation_accounts_for_every_file_line(spark, tmp_path):
    first_path = write_csv(
        tmp_path / "a.csv",
        make_csv_line(0),
        "",
        "broken on purpose",
        make_csv_line(9).replace(",view,1,", ",view,2,"),
    )
    second_path = write_csv(
        tmp_path / "b.csv",
        make_csv_line(0).replace(UUID, UUID.upper()),
        make_csv_line(20),
    )
    raw_text = read_text(spark, [first_path, second_path])
    assert_rows(
        files.line_counts(raw_text),
        "file_path csv_lines",
        (first_path, 4),
        (second_path, 2),
    )
    line_counts_df = files.reconcile_lines(raw_text, EVENT_FILE_SCHEMA)
    assert_rows(
        line_counts_df,
        "blank_lines bad_lines good_lines counts_match",
        (1, 1, 2, False),
        (0, 0, 2, True),
    )
    assert_rows(
        files.session_spellings(raw_text),
        "user_session line_count spellings",
        (UUID, 4, 2),
    )

    item_path = write_csv(tmp_path / "item.csv", "1,10,a,x", header=ITEM_HEADER)
    reconciliation_df = files.reconcile_pipeline_rows(
        raw_text, read_text(spark, [item_path])
    )
    columns = "file_path unloaded_lines removed_rows kept_rows categorized_rows"
    assert_rows(
        reconciliation_df, columns, (first_path, 2, 0, 2, 1), (second_path, 0, 1, 1, 1)
    )
