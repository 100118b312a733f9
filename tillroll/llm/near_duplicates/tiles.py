"""Cluster similar members within groups of any size without materializing all pairs.

Members are compared in *tiles* of bounded size. Each tile computes a similarity matrix and emits at most one
edge per member. A small group fits in one tile. A large group is hashed into overlapping blocks, which connects
most of it in linear time if its members are similar. The *minority* members, those left outside the group's
largest component, are then compared with every member so that no connection is missed. This is quadratic for
groups with many minority blocks, so members that provably have no match are pruned from those groups first.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll import settings
from tillroll.llm.near_duplicates.components import connected_components
from tillroll.operators.lookup import lookup
from tillroll.operators.skew import Transform
from tillroll.scratch import materialize

# Takes a tile's payloads and probe indices. Returns a boolean matrix marking the payloads similar to each
# probe, including the probe's own payload.
SimilarityFn = Callable[[list[bytes], np.ndarray], np.ndarray]

VISITOR_SPACING = 4  # One in N members is also assigned to a second block.
LARGE_GROUP_BLOCKS = 2
_EDGES_PER_BATCH = 100_000


def cluster_similar_members(
    members: DataFrame,
    payloads: DataFrame,
    similarity_fn: SimilarityFn,
    prune: Transform,
) -> DataFrame:
    """Return the connected components (``node``, ``root``) formed by linking similar nodes that share a group.

    ``members`` has ``group``, ``node`` and ``load``, the fraction of a tile that the node occupies. ``payloads``
    has one row per ``node`` with the binary ``payload`` to compare. Both should be materialized.
    ``prune`` receives the members of groups with many minority blocks and may drop any with no match in their group.
    """
    groups = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"), F.count("*").alias("size")
    )
    candidates = _join_group_members(members, groups.filter("size > 1").drop("size"))

    primary = _hash_bucket("blocks", seed=0)
    secondary = when(
        _hash_bucket(lit(VISITOR_SPACING), seed=1) == 0, _hash_bucket("blocks", seed=2)
    ).otherwise(primary)
    blocks = candidates.join(payloads, "node").select(
        "group",
        explode(array_distinct(array(primary, secondary))).alias("tile"),
        "node",
        lit(True),
        "payload",
    )
    roots = connected_components(_spanning_edges(blocks, similarity_fn))

    multi_block = candidates.filter("blocks > 1").drop("blocks")
    if multi_block.isEmpty():
        return roots
    with_roots = materialize(
        multi_block.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    unresolved, needs_pruning = (
        _filter_unresolved_groups(with_roots),
        col("stray_blocks") > LARGE_GROUP_BLOCKS,
    )
    if not unresolved.filter(needs_pruning).isEmpty():
        to_prune, others = (
            unresolved.filter(cond).select(*with_roots.columns)
            for cond in (needs_pruning, ~needs_pruning)
        )
        unresolved = _filter_unresolved_groups(
            materialize(others.unionByName(prune(to_prune)))
        )
    if unresolved.isEmpty():
        return roots
    return connected_components(
        roots.union(
            _spanning_edges(_build_minority_tiles(unresolved, payloads), similarity_fn)
        )
    )


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return members of groups with multiple roots, adding the largest component's root (``bulk``) and block counts."""
    groups = (
        members.groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "root"))["root"].alias("bulk"),
            ceil(F.sum("load")).alias("blocks"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
    )
    return _join_group_members(members, groups.filter("stray_blocks > 0"))


def _build_minority_tiles(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build one tile per (minority block, group block) pair in each group. Nodes are identified by their roots."""
    blocks = col("blocks")
    minority_blocks = col("stray_blocks")

    def assign_tiles(first: Column, count: Column, step: Column, probe: bool) -> Column:
        tile_ids = sequence(first, first + (count - 1) * step, step)
        return transform(
            tile_ids, lambda tile: struct(tile.alias("tile"), lit(probe).alias("probe"))
        )

    member_tiles = assign_tiles(
        _hash_bucket(blocks, seed=0), minority_blocks, blocks, probe=False
    )
    probe_tiles = assign_tiles(
        _hash_bucket(minority_blocks, seed=3) * blocks, blocks, lit(1), probe=True
    )
    assignments = when(col("root") == col("bulk"), member_tiles).otherwise(
        concat(member_tiles, probe_tiles)
    )
    return (
        members.join(payloads, "node")
        .select("group", "root", "payload", inline(assignments))
        .select("group", "tile", "root", "probe", "payload")
    )


def _join_group_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Materialize the members of ``groups`` joined with their group's columns. The join key may be skewed."""
    return materialize(lookup(members, materialize(groups), ["group"]).dropna())


def _hash_bucket(num_buckets: Column | str, seed: int) -> Column:
    return pmod(xxhash64("node", "group", lit(seed)), num_buckets)


def _spanning_edges(tiles: DataFrame, similarity_fn: SimilarityFn) -> DataFrame:
    """Return edges connecting similar nodes within each tile. Input columns are group, tile, node, probe and payload."""

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        )
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, nodes, is_probe, payloads = zip(*tile)
            probes = np.flatnonzero(is_probe)
            if len(probes) and len(nodes) > 1:
                roots = _find_component_roots(
                    np.array(nodes), probes, similarity_fn(list(payloads), probes)
                )
                yield from (
                    (node, root) for node, root in zip(nodes, roots) if node != root
                )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while edge_batch := set(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(list(np.array(list(edge_batch)).T), ["node", "root"])

    partitioned = tiles.repartition(
        settings.get_parallelism(tiles.sparkSession), "group", "tile"
    )
    return partitioned.sortWithinPartitions("group", "tile").mapInArrow(
        compare_tiles, "node bigint, root bigint"
    )


def _find_component_roots(
    nodes: np.ndarray, probes: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the minimum node id reachable from each node within a tile."""
    if adjacency.all():
        return np.full_like(nodes, nodes.min())
    sentinel = nodes.max()
    while True:
        probe_min = np.where(adjacency, nodes, sentinel).min(axis=1)
        updated = np.minimum(
            nodes, np.where(adjacency, probe_min[:, None], sentinel).min(axis=0)
        )
        if (updated == nodes).all():
            return nodes
        nodes = updated
