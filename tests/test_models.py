"""Evaluate the models on held-out data and against simple baselines."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.brute_force import area_under_roc
from tests.comparison import DuckDbDataset
from tests.rows import SECONDS_PER_DAY, collect_row_counts, event, events
from tillroll.models.automation import score_users
from tillroll.models.categories import predict_categories
from tillroll.models.purchase import build_session_features
from tillroll.queries import insights
from tillroll.sources.dataset import ShopData

MODELS = [
    insights.impute_missing_categories,
    insights.segment_customers,
    insights.predict_session_purchase,
    insights.recommend_products,
    insights.detect_automated_users,
]


@pytest.mark.parametrize("model", MODELS)
def test_model_is_deterministic_on_edge_cases_and_handles_empty_input(
    spark, odd_data, empty_data, request, model
):
    assert model(spark, empty_data).collect() == []
    first_result = collect_row_counts(model(spark, odd_data))
    request.getfixturevalue("as_if_huge")
    assert first_result and collect_row_counts(model(spark, odd_data)) == first_result


def test_category_accuracy_meets_brand_baseline(spark, shop_data):
    items = DuckDbDataset(shop_data).rows(
        "SELECT product_id, category_id, brand FROM unique_items WHERE product_id NOTNULL"
    )
    train_counts = Counter(
        (brand, category)
        for product, category, brand in items
        if category and product % 5
    )
    category_by_brand = dict(
        sorted(train_counts, key=lambda pair: (train_counts[pair], -pair[1]))
    )
    held_out = [
        (category, brand)
        for product, category, brand in items
        if category and not product % 5
    ]
    baseline_correct = sum(
        brand is not None and category_by_brand.get(brand) == category
        for category, brand in held_out
    )

    predictions = insights.impute_missing_categories(spark, shop_data).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        row[:2] for row in items if not row[1] or not row[0] % 5
    )
    assert {row.predicted_category_id for row in predictions} <= {
        category for _, category in train_counts
    }
    assert (
        sum(known == predicted for _, known, predicted in predictions)
        >= baseline_correct
    )


def test_held_out_categories_do_not_leak_into_model(spark, odd_data):
    data = ShopData(spark, odd_data)
    held_out = col("product_id") % 5 == 0
    catalog_df = (
        data.catalog()
        .groupBy("product_id")
        .agg(*(F.max(c).alias(c) for c in data.catalog().columns[1:]))
    )
    relabeled_df = catalog_df.withColumn(
        "category_id", when(held_out, 777).otherwise(col("category_id"))
    )
    expected_df, actual_df = (
        predict_categories(data.events(), items_df, held_out).rows
        for items_df in (catalog_df, relabeled_df)
    )
    assert collect_row_counts(
        expected_df.drop("known_category_id")
    ) == collect_row_counts(actual_df.drop("known_category_id"))


def test_segments_are_compact_and_buyers_are_assigned_to_nearest_centroid(
    spark, shop_data
):
    buyers_df = insights.segment_customers(spark, shop_data)
    summary_df = insights.customer_spend_summary(spark, shop_data)
    assert collect_row_counts(buyers_df.drop("segment")) == collect_row_counts(
        summary_df.drop("spend_rank")
    )

    matrix = np.array(buyers_df.drop("user_id").collect(), dtype=float)
    log_features = np.log1p(matrix[:, :3].clip(min=0))
    segments = matrix[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


def test_purchase_auc_meets_cart_count_baseline(spark, shop_data):
    sessions = DuckDbDataset(shop_data).rows("""
        SELECT user_session, min(bought) IS NOT NULL,
               count(*) FILTER (event_type = 'cart' AND coalesce(event_time < bought, true))
        FROM (
            SELECT *, min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY user_session) AS bought
            FROM clean_events WHERE user_session IS NOT NULL
        )
        GROUP BY user_session HAVING min(event_time) >= '2023-01-01'
        """)
    session_ids, labels, cart_counts = zip(*sorted(sessions), strict=True)
    *ids_and_labels, scores = zip(
        *sorted(insights.predict_session_purchase(spark, shop_data).collect()),
        strict=True
    )
    assert (
        ids_and_labels == [session_ids, labels] and 0 <= min(scores) <= max(scores) <= 1
    )
    assert area_under_roc(scores, labels) >= area_under_roc(cart_counts, labels)


def test_session_features_exclude_events_at_or_after_first_purchase(spark):
    before = [(0, "view"), (10, "cart")]
    after = [(20, "purchase"), (20, "cart"), (30, "view"), (40, "purchase")]
    rows = [event(*row, session="browser") for row in before] + [
        event(*row, session="buyer") for row in before + after
    ]
    browser_features, buyer_features = (
        build_session_features(events(spark, rows))
        .drop("user_session", "purchased")
        .collect()
    )
    assert browser_features == buyer_features


def collect_recommendations(
    spark, data_dir: str
) -> tuple[dict[int, list], dict[int, set], dict[int, set]]:
    """Validate the recommendations and return each user's recommended, historical and held-out products."""
    recommendations = defaultdict(list)
    history = defaultdict(set)
    held_out = defaultdict(set)
    interactions_sql = "SELECT user_id, product_id, event_time < '2023-01-01' FROM all_events WHERE COLUMNS('_id|_time') NOTNULL"
    for user, product, is_past in DuckDbDataset(data_dir).rows(interactions_sql):
        (history if is_past else held_out)[user].add(product)
    for user, rank, product in sorted(
        insights.recommend_products(spark, data_dir).collect()
    ):
        recommendations[user].append(product)
        assert rank == len(recommendations[user])

    products = set().union(*history.values())
    assert recommendations.keys() <= history.keys()
    for user, seen in history.items():
        assert (
            len(set(recommendations[user]) & (products - seen))
            == len(recommendations[user])
            == min(10, len(products - seen))
        )
    return recommendations, history, held_out


def test_recommends_all_unseen_products_when_fewer_than_ten_remain(spark, odd_data):
    recommendations, _, _ = collect_recommendations(spark, odd_data)
    assert any(0 < len(products) < 10 for products in recommendations.values())


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(spark, shop_data):
    recommendations, history, held_out = collect_recommendations(spark, shop_data)
    user_counts = Counter(product for seen in history.values() for product in seen)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: [p for p in popular_products if p not in seen][:10]
        for user, seen in history.items()
    }

    def count_hits(products_by_user: dict[int, list]) -> int:
        return sum(
            not held_out[user].isdisjoint(products_by_user[user]) for user in history
        )

    assert count_hits(recommendations) >= 0.9 * count_hits(baseline)


def test_only_bots_are_flagged_with_expected_signal(spark):
    rng = random.Random(4)
    human = [
        event(day * SECONDS_PER_DAY + rng.uniform(0, 900), product=n, user=1)
        for day in range(9)
        for n in range(12)
    ]
    double_click = [event(0, user=2)] * 3
    stuck_client = [event(0, user=3)] * 500
    periodic_bot = [event(30 * n, product=n, user=4) for n in range(500)]
    always_on_bot = [
        event(rng.uniform(0, SECONDS_PER_DAY), product=n, user=5, session=str(n))
        for n in range(300)
    ]
    scored = score_users(
        events(
            spark, human + double_click + stuck_client + periodic_bot + always_on_bot
        )
    ).collect()
    assert len(scored) == 5
    flagged = {row.user_id: row.main_sign for row in scored if row.automated}
    assert flagged == {3: "repeat_share", 4: "regularity", 5: "busiest_day_hours"}
