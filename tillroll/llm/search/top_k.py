"""The exact ``k`` highest inner products for each of many queries.

Vectors are grouped into classes of similar length, and large classes into slabs. The longest vectors give
each query a score to beat, which rules out all classes that are too short. A block of queries then meets
each remaining slab in a task of its own, and the tasks' best hits are merged.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillroll import settings
from tillroll.frames import create_local_df
from tillroll.llm.search.buckets import BUCKET_ROWS, SLACK, TopKHits, Vectors
from tillroll.scratch import materialize

NORM_CLASS_RATIO = 1.1
SEED_ROWS = 2_048
SLAB_ROWS = 32_768
BLOCK_ROWS = 4_096

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""

    def is_finite(value: Column) -> Column:
        return F.abs(value.cast("double")) < float("inf")

    return when(
        forall(vector, is_finite),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    slab_rows: int = SLAB_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` items (all if fewer).

    Both inputs have ``vec_id`` and an integer array ``vector``. Rows with a null in either are dropped, and
    shorter vectors are zero-padded. Ties go to the smaller id, and items with the query's own id are excluded.
    Duplicate items are kept, while duplicate queries are deduplicated. A task holds about ``slab_rows``
    items and ``block_rows`` queries; neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = items.sparkSession
    items = materialize(
        _with_norms(items).withColumn("number", monotonically_increasing_id())
    )
    queries = materialize(
        _with_norms(queries)
        .distinct()
        .withColumn("asker", monotonically_increasing_id())
    )
    query_count, query_dim = queries.agg(count("*"), F.max(size("vector"))).first()

    # Norms span less than 80 bits, so there are at most a few hundred classes to collect.
    norm_class = floor(log1p("length") / log(NORM_CLASS_RATIO)).alias("class")
    aggregates = (
        count("*").alias("rows"),
        F.max("length").alias("longest"),
        F.max(size("vector")).alias("width"),
    )
    class_stats = sorted(
        items.groupBy(norm_class).agg(*aggregates).collect(), reverse=True
    )
    if not class_stats or not query_count:
        return create_local_df(spark, [], _RESULT_SCHEMA)
    dim = max(1, query_dim, *(stats.width for stats in class_stats))
    num_blocks = ceil(query_count / block_rows)
    num_tasks = settings.get_parallelism(spark)
    slab_rows = min(
        slab_rows,
        max(
            BUCKET_ROWS,
            num_blocks * sum(stats.rows for stats in class_stats) // num_tasks,
        ),
    )
    slab_counts = [ceil(stats.rows / slab_rows) for stats in class_stats]
    slab_offsets = np.cumsum([0, *slab_counts])

    seed_items = items.orderBy(desc("length"), "id").limit(
        max(min(SEED_ROWS, slab_rows), k + 1)
    )
    max_norms = np.array([stats.longest for stats in class_stats])
    queries = materialize(
        _with_score_thresholds(
            queries, Vectors.of(seed_items.toArrow(), dim), k, max_norms, slab_offsets
        )
    )
    query_blocks = queries.filter("slabs > 0").select(
        "*",
        pmod(xxhash64("asker"), lit(num_blocks)).alias("block"),
        explode(expr("sequence(0, slabs - 1)")).alias("slab"),
    )
    layout = zip(
        (stats["class"] for stats in class_stats), slab_offsets.tolist(), slab_counts
    )
    item_slabs = (
        items.select("*", norm_class)
        .join(
            broadcast(
                create_local_df(
                    spark, layout, "class bigint, first_slab bigint, slabs bigint"
                )
            ),
            "class",
        )
        .withColumn("slab", col("first_slab") + pmod(xxhash64("number"), "slabs"))
        .filter(col("slab") < queries.agg(F.max("slabs")).first()[0])
        .select(
            "id",
            "vector",
            "length",
            explode(expr(f"sequence(0L, {num_blocks - 1})")).alias("block"),
            "slab",
        )
    )

    def search_slab(block: pa.Table, slab: pa.Table) -> pa.Table:
        top_k = TopKHits(Vectors.of(block, dim), k)
        top_k.bar_scores[:], top_k.bar_ids[:] = (
            block["bar_score"].to_numpy(),
            block["bar_id"].to_numpy(),
        )
        top_k.search(Vectors.of(slab, dim))
        rows, ids, scores = top_k.hits
        columns = block["asker"].take(rows), block["id"].take(rows), ids, scores
        return pa.table(list(columns), ["asker", "query_id", "vec_id", "score"])

    left, right = (
        df.repartition(num_tasks, "block", "slab").groupBy("block", "slab")
        for df in (query_blocks, item_slabs)
    )
    hits = left.cogroup(right).applyInArrow(
        search_slab, "asker bigint, query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("asker").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _with_norms(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))
    return df.select(
        col("vec_id").cast("bigint").alias("id"), vector, norm.alias("length")
    ).dropna()


def _with_score_thresholds(
    queries: DataFrame,
    seed_items: Vectors,
    k: int,
    max_norms: np.ndarray,
    slab_offsets: np.ndarray,
) -> DataFrame:
    """Add each query's ``k``-th best hit in ``seed_items`` as its threshold, and the number of ``slabs`` that could reach it."""

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(start, BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
        ):
            top_k = TopKHits(Vectors.of(pa.table(block), seed_items.matrix.shape[1]), k)
            top_k.search(seed_items)
            reachable = (
                np.outer(top_k.queries.lengths, max_norms) * (1 + SLACK)
                >= top_k.bar_scores[:, None]
            )
            new_columns = (
                top_k.bar_scores,
                top_k.bar_ids,
                slab_offsets[reachable.sum(axis=1)],
            )
            yield pa.record_batch(
                [*block.columns, *new_columns],
                [*block.column_names, "bar_score", "bar_id", "slabs"],
            )

    return queries.mapInArrow(
        compute_thresholds,
        f"{queries.schema.toDDL()}, bar_score bigint, bar_id bigint, slabs bigint",
    )
