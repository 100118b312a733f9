"""Group near-duplicate documents and select one representative per group.

1. Sketch each text once and collapse texts with identical shingle sets into one node.
2. Cluster nodes that share an LSH band and have similar signatures as candidates.
3. Verify edges within each cluster against the full shingle sets. Only candidate texts are shuffled.

Each group is a connected component of the verified edges.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tillroll.llm.near_duplicates.crowds import filter_link_candidates
from tillroll.llm.near_duplicates.minhash import MinHash, agreeing_signatures
from tillroll.llm.near_duplicates.tiles import cluster_similar_members
from tillroll.llm.tables import broadcast_if_small, pack_rows, unpack_rows
from tillroll.operators.lookup import lookup
from tillroll.scratch import materialize

TILE_ROWS = 512
SHINGLES_PER_ROW = (
    1024  # Longer texts count as multiple rows towards a tile's capacity.
)


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the row's group, and ``kept`` is true if it equals ``doc_id``. Texts
    that are null or have no words never match. Each row is compared by its own text, even if its ID is duplicated.
    Null IDs sort last. ``tile_rows`` limits per-task memory and does not affect the result.
    """
    return _with_representatives(documents, minhash, tile_rows).select(
        "identity.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("identity.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, from each :func:`near_duplicate_groups` group.

    Only rows duplicated on both ID and text are ranked. The rest go through a single anti-join, which avoids
    shuffling text if the list of duplicates is small enough to broadcast.
    """
    duplicates = materialize(
        _with_representatives(documents, minhash, tile_rows)
        .groupBy("identity", (col("identity") == col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    rows = pack_rows(documents, identity=_row_identity())
    deduped = rows.join(
        broadcast_if_small(duplicates.select("identity")), "identity", "left_anti"
    )
    ties = duplicates.filter("leads").select("identity")
    if not ties.isEmpty():
        deduped = deduped.unionByName(
            _deduplicate_by_identity(
                rows.join(broadcast_if_small(ties), "identity", "left_semi")
            )
        )
    return unpack_rows(deduped)


def _deduplicate_by_identity(rows: DataFrame) -> DataFrame:
    """Deterministically keep one row per identity. Each task keeps only its local first row before the shuffle."""
    identity_window = Window.partitionBy("identity").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        rows.withColumn("place", row_number().over(identity_window))
        .filter("place = 1")
        .drop("place")
    )


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with duplicate or null IDs. It sorts by ID, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )


def _with_representatives(
    documents: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and ``leader`` (the smallest identity in its group)."""
    texts = documents.select(_row_identity().alias("identity"), "text")
    sketches = materialize(
        texts.withColumn("sketch", minhash.sketch(col("text"))).select(
            "identity", "sketch.*"
        )
    )
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    )
    nodes = materialize(
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("identity").alias("identity"),
            count("*").alias("copies"),
            *sketch_aggs
        )
        .withColumn("node", monotonically_increasing_id())
    )

    def get_texts(selected_nodes: DataFrame) -> DataFrame:
        joined = texts.join(
            broadcast_if_small(selected_nodes.select("identity", "node")), "identity"
        )
        return joined.select("node", "text").distinct()

    def prune(members: DataFrame) -> DataFrame:
        member_nodes = materialize(
            nodes.select("node", "identity", "n_shingles").join(
                members, "node", "left_semi"
            )
        )
        members_with_counts = members.join(member_nodes.drop("identity"), "node")
        return filter_link_candidates(
            members_with_counts, get_texts(member_nodes), minhash
        ).drop("n_shingles")

    clusters = cluster_similar_members(
        nodes.select(
            explode("bands").alias("group"), "node", lit(1 / tile_rows).alias("load")
        ),
        nodes.select("node", col("signature").alias("payload")),
        partial(agreeing_signatures, minhash.least_agreement()),
        prune,
    )
    row_cost = least(ceil(col("n_shingles") / SHINGLES_PER_ROW), lit(tile_rows / 2))
    candidates = materialize(
        _add_root_self_loops(clusters)
        .join(nodes, "node")
        .select(
            col("root").alias("group"),
            "node",
            (row_cost / tile_rows).alias("load"),
            "identity",
            "digest",
        )
    )
    payloads = materialize(
        get_texts(candidates).select(
            "node", col("text").cast("binary").alias("payload")
        )
    )
    verified = cluster_similar_members(
        candidates.select("group", "node", "load"),
        payloads,
        minhash.similar_texts,
        prune,
    )

    components = materialize(
        candidates.join(verified, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    near_matches = lookup(
        components,
        components.groupBy("root").agg(F.min("identity").alias("leader")),
        ["root"],
    )
    exact_matches = nodes.filter("copies > 1").select("digest", "identity")
    all_matches = near_matches.select("digest", "leader").union(exact_matches)
    representatives = materialize(
        all_matches.groupBy("digest").agg(F.min("leader").alias("leader"))
    )
    joined = lookup(
        sketches.select("identity", "n_shingles", "digest"), representatives, ["digest"]
    )
    return joined.withColumn("leader", coalesce("leader", "identity"))


def _add_root_self_loops(components: DataFrame) -> DataFrame:
    return components.union(components.select("root").distinct().select("root", "root"))
