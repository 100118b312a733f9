"""Check the generic operators against pure-Python reference implementations on random inputs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.brute_force import exact_page_rank
from tests.rows import collect_row_counts
from tillroll.frames import create_local_df
from tillroll.operators import ordered
from tillroll.operators.cooccurrence import top_cooccurring_items
from tillroll.operators.graph import connected_components, page_rank
from tillroll.operators.skew import FAN_OUT, repeat_rows


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_lookback_matches_standard_window(spark, as_if_huge, keys):
    rng = random.Random(1)
    positions = [*range(-100, 200), *range(2**62, 2**62 + 50)]
    input_df = create_local_df(
        spark,
        (
            (
                rng.choice(["a", "a", "b", None]),
                position,
                rng.choice([None, *range(-3, 4)]),
            )
            for position in positions
        ),
        "key string, position bigint, value int",
    )
    value = col("value")
    measures = {
        "a": ordered.previous(value),
        "b": ordered.sum_before(value),
        "c": ordered.max_before(value),
    }
    blockwise_df = ordered.look_back_in_blocks(input_df, keys, ["position"], **measures)
    assert collect_row_counts(blockwise_df) == collect_row_counts(
        ordered.look_back_whole(input_df, keys, ["position"], **measures)
    )


def test_quantile_block_splits_tied_timestamps_by_secondary_sort_key(spark):
    same_timestamp_df = spark.range(8_000).selectExpr(
        "timestamp_micros(1234567) AS time", "id"
    )
    block = ordered.quantile_block(same_timestamp_df, ["time", "id"], 8)
    assert (
        same_timestamp_df.groupBy(block).count().agg(F.max("count")).first()[0] < 2_000
    )


def test_repeat_rows_emits_exact_number_of_copies(spark):
    copies = {"none": 0, "one": 1, "full": FAN_OUT, "uneven": 7 * FAN_OUT + 5}
    repeated_df = repeat_rows(
        create_local_df(spark, copies.items(), "name string, copies bigint"), "copies"
    )
    assert {"none": 0} | dict(repeated_df.groupBy("name").count().collect()) == copies


@pytest.mark.parametrize(
    ("small_size", "tile_items", "further"),
    [(100, 100, 40), (4, 100, 40), (4, 7, 40), (0, 100, 40), (2, 7, 400), (0, 7, 0)],
)
def test_top_cooccurring_items_are_exact_for_any_basket_size_threshold(
    spark, small_size, tile_items, further
):
    rng = random.Random(small_size + tile_items)
    sizes = [55, 40, 30, 30, 12, 9, 9, *rng.choices(range(1, 6), k=further)]
    baskets = [rng.sample(range(60), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = Counter()
    for item in range(60):
        top_items = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )[:3]
        expected.update(
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(top_items, start=1)
        )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_local_df(spark, rows, "basket int, item int")
    assert (
        collect_row_counts(
            top_cooccurring_items(basket_items_df, 3, small_size, tile_items)
        )
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_pairs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [*pairwise(chain), *((star[0], node) for node in star), pair, pair[::-1]]
    components = defaultdict(set)
    for node, label in connected_components(
        create_local_df(spark, edges, "source int, target int")
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [set(pair), set(star), set(chain)]


def test_page_rank_is_within_tolerance_for_cycles_hubs_and_dangling_nodes(spark):
    edges = [(a, b, 1) for a, b in pairwise(range(40))] + [
        (50, 51, 1),
        (51, 50, 1),
        (0, 50, 999),
    ]
    edges += [(spoke, 0, spoke) for spoke in range(100, 200)]
    scores = dict(
        page_rank(
            create_local_df(spark, edges, "source int, target int, weight bigint")
        ).collect()
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-3)
