"""Iterative graph algorithms built on joins and aggregations. Each pass's checkpoint replaces the previous one."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.operators.skew import find_hot_keys
from tillroll.scratch import IterationCheckpointer, materialize

STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``source``, ``target``) with its component's representative node.

    Each pass relabels a node with the lowest-hash node among itself and its neighbors, then drops the
    resulting self-loops. This shrinks any graph by a constant factor in expectation, so even a long
    chain needs few passes (randomized contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.next(_symmetrize_edges(edges))
    can_broadcast = fits_broadcast(
        edges
    )  # Upper bound: no later table has more rows or wider rows.

    def relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
        joined = lookup(
            df, label_map.toDF(column, "_name"), [column], fits=can_broadcast or None
        )
        return joined.withColumn(column, coalesce("_name", column)).drop("_name")

    label_maps = []
    for seed in count():
        min_neighbors = edges.groupBy("source").agg(
            min_by("target", _priority("target", seed)).alias("target")
        )
        target_has_lower_hash = _priority("target", seed) < _priority("source", seed)
        label = when(target_has_lower_hash, col("target")).otherwise(col("source"))
        label_map = materialize(
            min_neighbors.select(col("source").alias("node"), label.alias("label"))
        )
        label_maps.append(label_map)
        edges = checkpointer.next(
            _symmetrize_edges(
                relabel(relabel(edges, "source", label_map), "target", label_map)
            )
        )
        if edges.isEmpty():
            break

    labels = label_maps.pop()
    for previous_map in reversed(label_maps):
        labels = checkpointer.next(relabel(previous_map, "label", labels))
    return labels


def _priority(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    non_loop_edges = edges.filter(col("source") != col("target"))
    return non_loop_edges.select(
        inline(array(struct("source", "target"), reverse_edge))
    ).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges (``source``, ``target``, ``weight``).

    Scores sum to 1, and a dangling node (no outgoing edges) distributes its score across all nodes. Iteration
    stops once every score is provably within the relative ``tolerance``, rather than after a fixed count.

    Error bound: up to a scale factor, the scores solve ``y = base + A y`` for any constant ``base > 0``, where
    ``A`` is the damped transition matrix. If one iteration changes no rank by more than ``e * (base + A base)``,
    all remaining iterations combined change none by more than ``2 e y``, and normalization at most doubles that.
    """
    if not 0 < damping < 1 or not 0 < tolerance < 1:
        raise ValueError("damping and tolerance lie between 0 and 1")
    transitions, nodes = _build_transitions(materialize(edges))
    hot_sources = find_hot_keys(transitions, ["source"])
    ranks = nodes.select(
        "node", lit(1.0).alias("rank"), "dangling", lit(1.0).alias("change")
    )
    checkpointer = IterationCheckpointer()

    while True:
        node_count, total_mass, dangling_mass, max_change = ranks.agg(
            F.count("*"),
            F.sum("rank"),
            F.sum(col("rank") * col("dangling")),
            F.max("change"),
        ).first()
        if not node_count or max_change <= tolerance / 5:
            return ranks.select(
                "node", (col("rank") / (total_mass or 1.0)).alias("score")
            )
        base_rank = ((1 - damping) * total_mass + damping * dangling_mass) / node_count
        for _ in range(STEPS_PER_PASS):
            # Use a shuffle hash join: a broadcast would collect all ranks on the driver in every iteration.
            source_ranks = ranks.select(col("node").alias("source"), "rank").hint(
                "shuffle_hash"
            )
            ranks = _next_ranks(
                lookup(
                    transitions,
                    source_ranks,
                    ["source"],
                    skewed_like=hot_sources,
                    fits=False,
                ),
                base_rank,
                damping,
            )
        ranks = checkpointer.next(ranks)


def _build_transitions(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the transitions, with each edge's ``share`` of its source's outgoing weight, and the nodes.

    Every node also gets a self-loop with zero share. This keeps the node in each iteration's output
    and carries its previous rank and ``dangling`` flag.
    """
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    nodes = nodes.withColumn("dangling", isnull("outgoing").cast("int"))
    normalized_edges = lookup(
        edges, nodes.select(col("node").alias("source"), "outgoing"), ["source"]
    ).select("source", "target", (col("weight") / col("outgoing")).alias("share"))
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
        "dangling",
    )
    # Cluster by source so the transitions compress well when shuffled for the join with the source ranks.
    transitions = normalized_edges.unionByName(
        self_loops, allowMissingColumns=True
    ).hint("rebalance", "source")
    return materialize(transitions.sortWithinPartitions("source")), nodes


def _next_ranks(
    contributions: DataFrame, base_rank: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration over the transitions joined with their source's ``rank``."""
    new_rank = base_rank + damping * F.sum(col("share") * col("rank"))
    previous_rank = F.max(when(isnotnull("dangling"), col("rank")))
    error_scale = base_rank * (1 + damping * F.sum("share"))
    return contributions.groupBy(col("target").alias("node")).agg(
        new_rank.alias("rank"),
        F.max("dangling").alias("dangling"),
        (F.abs(new_rank - previous_rank) / error_scale).alias("change"),
    )
