"""Recommendations of products that a user has not interacted with yet.

The model combines item-based nearest neighbours with a popularity baseline. A product's score is the
fraction of users who interacted with it, plus its weighted affinity to each product in the user's history
that has it as a neighbour. The score is defined for every user-product pair, but only neighbours and the
most popular unseen products can rank in the top N, so the results are exact without a cross join.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    some,
    struct,
    xxhash64,
)

from tillroll.analytics.products import count_product_transitions
from tillroll.frames import union_with_source, union_all
from tillroll.functions.measures import total
from tillroll.operators.lookup import lookup
from tillroll.operators.ordered import look_back_in_blocks, sum_before
from tillroll.operators.ranking import top_n_per_key
from tillroll.operators.skew import repartition_by_row_count
from tillroll.scratch import materialize

log = logging.getLogger(__name__)

NEIGHBOURS = 5
AFFINITY_WEIGHT = 0.05
AFFINITY_SHRINKAGE = 20  # Added to each product's user count to down-weight noisy edges from rare products.


@dataclass(frozen=True)
class Recommendations:
    """Recommendations and evaluation counts. ``rows`` has ``user_id``, ``pick_rank`` and ``product_id``.

    A user is testable if, in the test period, they interacted with a product from the training data that
    was new to them. They count as a hit if their recommendations included such a product.
    """

    rows: DataFrame
    testable_users: int
    hits: int


def recommend(
    events: DataFrame,
    cutoff: datetime,
    top_n: int = 10,
    neighbour_count: int = NEIGHBOURS,
) -> Recommendations:
    """Recommend ``top_n`` unseen products per user from the events before ``cutoff``, and evaluate on the rest.

    ``neighbour_count`` is the k in k-nearest neighbours: the number of strongest edges kept per product.
    It affects the results, and the cost grows linearly with it.
    """
    events = events.dropna(subset=["user_id", "product_id"])
    train_events = events.filter(col("event_time") < lit(cutoff))
    test_events = events.filter(col("event_time") >= lit(cutoff))
    history = materialize(train_events.select("user_id", "product_id").distinct())
    users = materialize(
        history.groupBy("user_id").agg(count("*").alias("known_products"))
    )
    products = materialize(_rank_by_popularity(history))
    user_count = users.count()
    estimated_rows = history.count() * (neighbour_count + 1) + user_count * top_n

    raw_candidates = union_all(
        [
            history.withColumn("known", lit(True)),
            lookup(
                history,
                _neighbours(train_events, products, neighbour_count),
                ["product_id"],
                result_rows=estimated_rows,
            )
            .filter(isnotnull("neighbour"))
            .select("user_id", col("neighbour").alias("product_id"), "affinity"),
            _popular_candidates(history, users, products, top_n),
        ],
        fill_missing=True,
    )
    # Candidates rarely repeat, so map-side aggregation would fill task memory and barely reduce the shuffle.
    candidates = (
        repartition_by_row_count(
            raw_candidates, ["user_id", "product_id"], estimated_rows
        )
        .groupBy("user_id", "product_id")
        .agg(F.max("known").alias("known"), total("affinity").alias("affinity"))
        .filter(isnull("known"))
    )
    score = col("users") / max(user_count, 1) + AFFINITY_WEIGHT * col("affinity")
    scored = lookup(
        candidates, products, ["product_id"], skewed_like=history
    ).withColumn("score", score)
    top_candidates = top_n_per_key(
        scored, ["user_id"], [desc("score"), asc("place")], top_n, "pick_rank"
    )
    recommendations = materialize(
        top_candidates.select("user_id", "pick_rank", "product_id")
    )

    testable_users, hits = _count_testable_and_hit_users(
        recommendations, history, products, test_events
    )
    log.info(
        "hit rate: %d of %d testable users (%.1f%%)",
        hits,
        testable_users,
        100 * hits / max(testable_users, 1),
    )
    return Recommendations(recommendations, testable_users, hits)


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Return each product's ``users`` count and 1-based rank (``place``). Ties break by hash to avoid skew."""
    products = history.groupBy("product_id").agg(count("*").alias("users"))
    products = products.withColumn(
        "order", xxhash64("product_id") / 2.0**65 - col("users")
    )
    ranked = look_back_in_blocks(
        products, [], ["order", "product_id"], ahead=sum_before(lit(1))
    )
    return ranked.select(
        "product_id", "users", (coalesce("ahead", lit(0)) + 1).alias("place")
    )


def _neighbours(
    train_events: DataFrame, products: DataFrame, neighbour_count: int
) -> DataFrame:
    """Return each product's top neighbours by transition count in either direction, with their ``affinity``."""
    bidirectional_edges = array(
        struct(col("source").alias("product_id"), col("target").alias("neighbour")),
        struct(col("target").alias("product_id"), col("source").alias("neighbour")),
    )
    edges = (
        count_product_transitions(train_events, "user_id")
        .select(inline(bidirectional_edges), "weight")
        .groupBy("product_id", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    top_edges = top_n_per_key(
        edges,
        ["product_id"],
        [desc("weight"), asc("neighbour")],
        neighbour_count,
        "nearness",
    )
    # Cast to decimal so that sums do not depend on aggregation order.
    affinity = least(
        col("weight") / (col("users") + AFFINITY_SHRINKAGE), lit(1.0)
    ).cast("decimal(8,7)")
    affinities = top_edges.join(products, "product_id").select(
        "product_id", "neighbour", affinity.alias("affinity")
    )
    return materialize(affinities)


def _popular_candidates(
    history: DataFrame, users: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return candidates that include each user's ``top_n`` most popular unseen products.

    These rank within the first ``top_n + known_products``, each at most ``top_n`` positions after the start
    of the ranking or after a product the user has seen. Each row therefore explodes into at most ``top_n`` rows.
    """
    product_ranks = products.select("product_id", "place")
    ranked_history = lookup(
        lookup(history, product_ranks, ["product_id"]),
        users,
        ["user_id"],
        skewed_like=history,
    )
    start_ranks = ranked_history.drop("product_id").unionByName(
        users.withColumn("place", lit(0))
    )
    max_rank = col("known_products") + top_n
    next_ranks = sequence(col("place") + 1, least(col("place") + top_n, max_rank))
    candidate_ranks = start_ranks.filter(col("place") < max_rank).select(
        "user_id", explode(next_ranks).alias("place")
    )
    return (
        lookup(candidate_ranks, product_ranks, ["place"])
        .filter(isnotnull("product_id"))
        .drop("place")
    )


def _count_testable_and_hit_users(
    recommendations: DataFrame,
    history: DataFrame,
    products: DataFrame,
    test_events: DataFrame,
) -> tuple[int, int]:
    pair_keys = ["user_id", "product_id"]
    test_interactions = lookup(
        test_events.select(*pair_keys), products, ["product_id"]
    ).filter(isnotnull("place"))
    sources = {"known": history, "picked": recommendations, "met": test_interactions}
    tagged = union_with_source(
        {source: df.select(*pair_keys) for source, df in sources.items()}, "kind"
    )
    tagged = repartition_by_row_count(
        tagged,
        pair_keys,
        history.count() + recommendations.count() + test_events.count(),
    )
    pair_flags = tagged.groupBy(*pair_keys).agg(
        *(some(col("kind") == source).alias(source) for source in sources)
    )
    user_flags = pair_flags.groupBy("user_id").agg(
        (some("known") & some(col("met") & ~col("known"))).alias("testable"),
        some(col("met") & col("picked")).alias("hit"),
    )
    return tuple(user_flags.agg(count_if("testable"), count_if("hit")).first())
