"""Lossless, linear-time candidate pruning for large groups of texts that share a passage but are not near-duplicates.

A shingle is *shared* if it occurs in at least two of the texts. A pair's intersection size is bounded by ``s``,
the smaller of their shared shingle counts. At threshold ``t``, the pair can therefore be similar only if
``(1 + t) * s >= t * (size + other size)``. A text that fails this test against every group member can be pruned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    greatest,
    lit,
)

from tillroll.llm.near_duplicates.minhash import MinHash
from tillroll.operators.lookup import lookup
from tillroll.scratch import materialize


def filter_link_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``members`` (``group``, ``node``, ``n_shingles``) that could be similar to another in their group.

    ``texts`` must have exactly one row per member node, with its ``text``.
    """
    shingles = texts.select("node", minhash.shingles(col("text")).alias("all"))
    by_shingle = shingles.select("node", explode_outer("all").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = (
        by_shingle.agg(F.min("node").alias("node"), count("*").alias("texts"))
        .filter("texts = 1")
        .groupBy("node")
    )
    counts = members.join(unshared.agg(count("*").alias("own")), "node", "left")
    counts = materialize(
        counts.withColumn("shared", col("n_shingles") - coalesce("own", lit(0)))
    )

    # Window partitions have one row per distinct shared shingle count, regardless of the number of texts.
    thresholds = counts.groupBy("group", "shared").agg(
        (minhash.percent * F.min("n_shingles")).alias("needed")
    )
    scaled_overlap = (100 + minhash.percent) * col("shared")
    group_window = Window.partitionBy("group")
    bound_vs_higher = scaled_overlap - F.min("needed").over(
        group_window.orderBy(desc("shared"))
    )
    bound_vs_lower = F.max(scaled_overlap - col("needed")).over(
        group_window.orderBy("shared")
    )
    bounds = materialize(
        thresholds.select(
            "group", "shared", greatest(bound_vs_higher, bound_vs_lower).alias("room")
        )
    )
    joined = lookup(counts, bounds, ["group", "shared"])
    return joined.filter(minhash.percent * col("n_shingles") <= col("room")).select(
        *members.columns
    )
