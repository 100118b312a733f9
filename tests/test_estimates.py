"""Check approximate and nondeterministic queries against exact results, within each query's error tolerance."""

from bisect import bisect_left, bisect_right

import pytest

from tests.brute_force import exact_page_rank
from tests.comparison import DuckDbDataset, row_multiset
from tillroll.quality.duplicate_causes import estimated_removed_share
from tillroll.queries import catalog, duplicates, insights, profiling
from tillroll.queries.sql import with_shared_relations
from tillroll.sources.dataset import MONTHLY_TABLES

KEY = "event_type, product_id, price, user_id, user_session"


@pytest.fixture(params=["large_shop_data", "odd_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data):
    exact = DuckDbDataset(data).rows("""
        SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'all' END,
               coalesce(day, month), count(*), count(DISTINCT user_id), count(DISTINCT user_session)
        FROM (SELECT *, event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month FROM all_events)
        WHERE event_time IS NOT NULL
        GROUP BY GROUPING SETS (day, month, ())
        """)
    actual = {
        row[:2]: row[2:]
        for row in profiling.approx_distinct_users(spark, data).collect()
    }
    assert actual == {
        row[:2]: (row[2], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in exact
    }


def test_quantiles_are_observed_prices_within_half_percent_rank_error(spark, data):
    sorted_prices_sql = "SELECT event_type, list(price ORDER BY price) FROM all_events WHERE price IS NOT NULL GROUP BY 1"
    prices = dict(DuckDbDataset(data).rows(sorted_prices_sql))
    actual = profiling.approx_price_quantiles(spark, data).collect()
    assert len(actual) == 5 * len(prices)
    for event_type, percentile, row_count, price in actual:
        lower_rank = bisect_left(prices[event_type], price)
        upper_rank = bisect_right(prices[event_type], price)
        assert row_count == len(prices[event_type]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / row_count - 0.5
            <= percentile
            <= 100 * upper_rank / row_count + 0.5
        )


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data):
    exact = DuckDbDataset(data).rows("""
        SELECT name, value, count(*), (SELECT count(*) FROM all_events) AS total
        FROM (UNPIVOT all_events ON product_id::VARCHAR, user_id::VARCHAR, user_session)
        GROUP BY name, value HAVING count(*) >= 0.005 * total
        """)
    actual = {
        row[:2]: row[2:] for row in profiling.approx_heavy_keys(spark, data).collect()
    }
    assert actual == {
        (name, value): (pytest.approx(row_count, abs=0.0025 * total), total)
        for name, value, row_count, total in exact
        if row_count >= 0.01 * total or (name, value) in actual
    }


def test_duplicate_share_estimate_is_within_tolerance_and_deterministic(spark, data):
    exact = DuckDbDataset(data).rows(f"""
        SELECT source_table, count(*), avg(coalesce(gap <= 1000000, false)::INTEGER)
        FROM (
            SELECT source_table, epoch_us(event_time) - lag(epoch_us(event_time))
                OVER (PARTITION BY source_table, {KEY} ORDER BY event_time) AS gap
            FROM sourced_events WHERE event_time IS NOT NULL
        )
        GROUP BY source_table
        """)
    expected = {
        table: (row_count, pytest.approx(share, abs=0.015))
        for table, row_count, share in exact
    }
    actual = set(duplicates.estimate_duplicate_share(spark, data).collect())
    assert {row[0]: row[1:] for row in actual} == dict.fromkeys(
        MONTHLY_TABLES, (0, 0)
    ) | expected
    assert actual == set(duplicates.estimate_duplicate_share(spark, data).collect())


def test_duplicate_share_estimate_is_accurate_under_key_skew(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "timestamp_millis(id * 300) AS event_time",
        "if(id % 3 = 0, 0, id) AS user_id",
        *(
            f"NULL AS {name}"
            for name in ("event_type", "product_id", "price", "user_session")
        ),
    )
    assert estimated_removed_share(
        {"events": skewed_df}
    ).first().approx_removed_share == pytest.approx(1 / 3, abs=0.015)


def test_sample_returns_categorized_rows_from_enriched_table(spark, odd_data):
    statement = with_shared_relations(
        "SELECT * FROM enriched_events WHERE category_id IS NOT NULL"
    )
    sample = row_multiset(catalog.sample_enriched_events(spark, odd_data).toArrow())
    assert sample.total() == 5 and sample <= row_multiset(
        DuckDbDataset(odd_data).table(statement)
    )


@pytest.mark.parametrize("data", ["shop_data", "odd_data", "empty_data"], indirect=True)
def test_navigation_rank_matches_exact_page_rank(spark, data):
    edges = DuckDbDataset(data).rows("""
        SELECT lag(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS source, product_id, 1
        FROM all_events
        WHERE event_type = 'view' AND event_time NOTNULL AND product_id NOTNULL AND user_session NOTNULL
        QUALIFY source <> product_id
        """)
    scores = dict(insights.product_navigation_rank(spark, data).collect())
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-3)
