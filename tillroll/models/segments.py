"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillroll.analytics.shoppers import buyer_profiles
from tillroll.scratch import materialize

FEATURES = ("recency_days", "purchase_days", "spend")
BUYERS_PER_TASK = 50_000


def segment_buyers(events: DataFrame, segment_count: int = 5) -> DataFrame:
    """Return :func:`buyer_profiles` with a 0-based k-means ``segment`` column.

    Buyers with identical features get the same segment. Features are log-transformed and standardized,
    so that a few high-spend outliers do not form their own segments.
    """
    buyers = materialize(buyer_profiles(events))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES
    ]
    # Round off floating-point noise, which depends on the order in which task results are summed.
    buyer_count, means, stddevs = buyers.agg(
        count("*"),
        *(
            array(*(F.round(agg_func(feature), 9) for feature in log_features))
            for agg_func in (avg, stddev_pop)
        ),
    ).first()
    if not any(stddevs):
        return buyers.withColumn("segment", lit(0))

    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
        if stddev
    ]
    feature_vector = array_to_vector(array(*scaled)).alias("features")
    # Even with a seed, k-means initialization depends on partitioning and row order, so make both deterministic.
    training = (
        buyers.repartition(buyer_count // BUYERS_PER_TASK + 4, "user_id")
        .sortWithinPartitions("user_id")
        .select(feature_vector)
    )
    model = KMeans(
        k=segment_count, seed=1, maxIter=100, tol=5e-3, predictionCol="segment"
    ).fit(training)
    return model.transform(buyers.select("*", feature_vector)).drop("features")
