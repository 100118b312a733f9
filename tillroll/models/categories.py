"""Category prediction for products that have no category in the catalogue.

A naive Bayes classifier combines three signals: the categories of the product's brand, the categories
of products visited immediately before or after it, and the likelihood of its price in each category.
Training uses aggregations, and each product is scored only against candidate categories with supporting
evidence, which avoids a cross join of products and categories.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    min_by,
    sqrt,
    struct,
    var_pop,
)

from tillroll.analytics.products import count_product_transitions
from tillroll.frames import union_all
from tillroll.functions.measures import total
from tillroll.operators.items import unique_items
from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.operators.ranking import first_per_key
from tillroll.scratch import materialize

log = logging.getLogger(__name__)

NEIGHBOUR_WEIGHT = 6.0
PRIOR_PRICE_VARIANCE = (
    1.0  # Weighted as one product, so small categories get a wide price distribution.
)
MAX_PRICE_PENALTY = (
    6.0  # Prevents an outlier price from outweighing all other evidence.
)


@dataclass(frozen=True)
class CategoryPredictions:
    """Prediction results. ``rows`` has ``product_id``, ``known_category_id`` and ``predicted_category_id``."""

    rows: DataFrame
    held_out_items: int
    accuracy: float | None


def predict_categories(
    events: DataFrame, catalog: DataFrame, held_out: Column
) -> CategoryPredictions:
    """Predict categories for uncategorized and ``held_out`` items, and measure accuracy on the latter."""
    log_price = F.round(avg(ln("price")), 6).alias("log_price")
    prices = events.filter(col("price") > 0).groupBy("product_id").agg(log_price)
    is_training = (isnotnull("category_id") & ~held_out).alias("trains")
    items = materialize(
        unique_items(catalog)
        .filter(isnotnull("product_id"))
        .join(prices, "product_id", "left")
        .select("product_id", "category_id", "brand", "log_price", is_training)
    )
    targets = items.filter(~col("trains"))
    predictions = _classify(
        targets.drop("category_id"),
        items.filter("trains"),
        events,
        fits_broadcast(items),
    )
    labels = targets.select("product_id", col("category_id").alias("known_category_id"))
    results = materialize(labels.join(predictions, "product_id", "left"))

    is_correct = (
        col("known_category_id").eqNullSafe(col("predicted_category_id")).cast("int")
    )
    held_out_count, accuracy = (
        results.filter(isnotnull("known_category_id"))
        .agg(count("*"), avg(is_correct))
        .first()
    )
    log.info("accuracy on %d held-out items: %s", held_out_count, accuracy)
    return CategoryPredictions(results, held_out_count, accuracy)


def _classify(
    targets: DataFrame, training: DataFrame, events: DataFrame, fits: bool
) -> DataFrame:
    """Return the highest-scoring category for each target product.

    ``fits`` indicates whether the full item table, and therefore any aggregate of it, can be broadcast.
    """
    price_count = count("log_price")
    category_stats = materialize(
        training.groupBy("category_id").agg(
            count("*").alias("products"),
            avg("log_price").alias("usual_price"),
            (
                (var_pop("log_price") * price_count + PRIOR_PRICE_VARIANCE)
                / (price_count + 1)
            ).alias("price_variance"),
        )
    )
    training_count, most_common_category = category_stats.agg(
        F.sum("products"),
        min_by("category_id", struct(-col("products"), "category_id")),
    ).first()

    brand_votes = training.groupBy("brand", "category_id").agg(
        count("*").alias("brand_votes")
    )
    evidence = union_all(
        [
            lookup(
                targets.select("product_id", "brand"), brand_votes, ["brand"], fits=fits
            ).drop("brand"),
            _neighbour_votes(events, training, fits),
            targets.select(
                "product_id",
                lit(most_common_category).cast("bigint").alias("category_id"),
            ),
        ],
        fill_missing=True,
    )
    candidates = materialize(
        evidence.filter(isnotnull("category_id"))
        .groupBy("product_id", "category_id")
        .agg(
            total("brand_votes").alias("brand_votes"),
            total("neighbour_votes").alias("neighbour_votes"),
        )
        .join(targets.select("product_id", "log_price"), "product_id")
    )

    squared_z_score = (col("log_price") - col("usual_price")) ** 2 / col(
        "price_variance"
    )
    price_penalty = least(
        (squared_z_score + ln("price_variance")) / 2, lit(MAX_PRICE_PENALTY)
    )
    score = (
        ln(col("brand_votes") + col("products") / (training_count or 1))
        + NEIGHBOUR_WEIGHT * log1p("neighbour_votes")
        - price_penalty
    )
    scored = lookup(candidates, category_stats, ["category_id"], fits=fits).withColumn(
        "score", F.round(score, 6)
    )
    top_candidates = first_per_key(
        scored, ["product_id"], [desc("score"), asc("category_id")]
    )
    return top_candidates.select(
        "product_id", col("category_id").alias("predicted_category_id")
    )


def _neighbour_votes(events: DataFrame, training: DataFrame, fits: bool) -> DataFrame:
    """Propagate each training product's category to its neighbours as a weighted vote.

    Votes are weighted by ``1 / sqrt(degree)`` to limit the influence of highly connected best-sellers.
    """
    bidirectional_edges = array(
        struct(col("source").alias("product_id"), col("target").alias("voter")),
        struct(col("target").alias("product_id"), col("source").alias("voter")),
    )
    neighbours = materialize(
        count_product_transitions(events, "user_session")
        .select(inline(bidirectional_edges))
        .distinct()
    )
    weighted_votes = (
        neighbours.groupBy("voter")
        .agg((1 / sqrt(count("*"))).alias("neighbour_votes"))
        .join(training.select(col("product_id").alias("voter"), "category_id"), "voter")
    )
    return lookup(neighbours, weighted_votes, ["voter"], fits=fits).drop("voter")
