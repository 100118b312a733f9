from math import floor, inf, nan
from operator import mul
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import stored_rows, with_conflicting_columns
from tillroll.frames import create_local_df
from tillroll.llm.queries import highest_inner_products
from tillroll.llm.search import buckets
from tillroll.llm.search.top_k import quantize, top_k_inner_products


def make_vectors(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def random_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(14)
    noise = rng.normal(size=(count, 6))
    clustered = rng.normal(size=(60, 6))[rng.integers(60, size=count)] + noise / 200
    vectors_by_kind = {
        "uneven lengths": noise * 100 * rng.lognormal(sigma=2, size=(count, 1)),
        "tight clusters": 10_000
        * clustered
        / np.linalg.norm(clustered, axis=1, keepdims=True),
        "many ties": noise.clip(-1, 1),
        "beyond doubles": noise * 2 + 2**29,
    }
    return vectors_by_kind[kind].astype(np.int64)


@pytest.mark.parametrize(
    "kind", ["uneven lengths", "tight clusters", "many ties", "beyond doubles"]
)
def test_top_k_matches_brute_force_across_slabs_and_blocks(spark, kind):
    items = list(enumerate(random_vectors(kind, 1_500).tolist()))
    queries = [*items[::50], (-1, [-1] * 6), (-2, [0] * 6)]
    hits_df = top_k_inner_products(
        make_vectors(spark, queries),
        make_vectors(spark, items),
        5,
        slab_rows=400,
        block_rows=12,
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(queries, items, 5)


@pytest.mark.parametrize("kind", ["uneven lengths", "tight clusters"])
def test_pruning_skips_most_inner_products_without_losing_hits(kind):
    matrix = random_vectors(kind, 20_000)
    items = buckets.Vectors(
        np.arange(len(matrix)), matrix, np.linalg.norm(matrix, axis=1)
    )
    top_k = buckets.TopKHits(items[:50], 3)
    original_products = buckets._products
    score_blocks = []
    with patch.object(
        buckets,
        "_products",
        lambda *args: score_blocks.append(original_products(*args)) or score_blocks[-1],
    ):
        top_k.search(items)
    scores = matrix[:50] @ matrix.T
    np.fill_diagonal(scores, buckets.LOWEST)
    assert (top_k.hits[2].reshape(50, 3) == np.sort(scores)[:, :-4:-1]).all()
    assert sum(block.size for block in score_blocks) < 0.2 * scores.size


def test_top_k_handles_edge_case_vectors_and_ids(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    df = with_conflicting_columns(
        make_vectors(spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])])
    )
    assert sorted(top_k_inner_products(df, df).collect()) == brute_force_top_k(
        valid_rows[:2] + valid_rows[3:], valid_rows, 10
    )
    empty_df = make_vectors(spark, [])
    overflow_df = make_vectors(spark, [(1, [2**62]), (2, [2**62])])
    assert (
        top_k_inner_products(df, empty_df).collect()
        == top_k_inner_products(empty_df, df).collect()
        == []
    )
    assert {
        row.score for row in top_k_inner_products(overflow_df, overflow_df).collect()
    } == {buckets.HIGHEST}


def test_only_finite_vectors_are_quantized(spark):
    df = create_local_df(
        spark,
        zip([[0.5, -0.0001], [], None, [1.0, None], [nan], [-inf]]),
        "embedding array<float>",
    )
    assert [
        vector for (vector,) in df.select(quantize(col("embedding"))).collect()
    ] == [[512, -1], [], *[None] * 4]


def test_embedding_search_matches_brute_force(spark, large_shop_data):
    rows = stored_rows(large_shop_data, "embeddings")
    items = [
        (row["vec_id"], [floor(1024 * x) for x in row["embedding"]]) for row in rows
    ]
    queries = [item for item in items if item[0] % 100 == 0]
    assert sorted(
        highest_inner_products(spark, large_shop_data).collect()
    ) == brute_force_top_k(queries, items, 10)
