"""Exact top-N item co-occurrence for any number of baskets of any size.

Small baskets produce a bounded number of pairs per item, which are counted directly. A large basket of
``n`` items would produce ``n * n`` pairs, few of which reach the top N. Three optimizations prune them:

- Items in the same large baskets form an *equivalence class*. One representative is queried per class, and
  only the smallest few ids in a class can win a tie.
- A pair's count is bounded by the smaller of its two basket counts. Each class is first compared with the most
  frequent items in its baskets to set a *threshold* (``bar``), then only with basket slices that could meet it.
- Large-basket membership is encoded in 64-bit bitsets. Two items are compared once per bitset, in their first
  common basket, and pairs that cannot meet the threshold are pruned immediately.

The remaining comparisons are partitioned into tiles of bounded size, so large baskets are spread across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_xor,
    col,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll import settings
from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.operators.ordered import look_back_in_blocks, sum_before
from tillroll.operators.ranking import top_n_per_key
from tillroll.scratch import materialize

SMALL_BASKET_ITEMS = 128
TILE_ITEMS = 1_024
INITIAL_PARTNERS = 32


def top_cooccurring_items(
    basket_items: DataFrame,
    top_n: int,
    small_basket_limit: int = SMALL_BASKET_ITEMS,
    tile_size: int = TILE_ITEMS,
) -> DataFrame:
    """Return the ``top_n`` ``other`` items for each ``item``, ranked by the number of ``shared`` baskets.

    ``basket_items`` must be materialized and hold distinct (``basket``, ``item``) rows. Ties go to the smaller id,
    and ``rank`` is 1-based. ``small_basket_limit`` and ``tile_size`` affect how work is split, not the result.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > small_basket_limit)
    )
    if large_baskets.isEmpty():
        return _top_pairs_per_item(_count_pairs(_generate_pairs(basket_items)), top_n)

    indexed_baskets = _with_row_index(
        large_baskets.withColumn("largest_first", -col("count")),
        [],
        ["largest_first", "basket"],
        "number",
    )
    basket_items = lookup(
        basket_items,
        materialize(indexed_baskets.select("basket", "number")),
        ["basket"],
    )
    large_basket_items = basket_items.dropna().selectExpr(
        "item", "number DIV 64 AS word", "int(number % 64) AS bit"
    )
    bitsets = materialize(
        large_basket_items.groupBy("item", "word").agg(
            expr("bit_or(shiftleft(1L, bit)) AS bits")
        )
    )
    # Identify each equivalence class by two 64-bit hashes to avoid collecting a list of baskets per item.
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "word", "bits")).alias(seed) for seed in "ab")
    )
    items = materialize(
        bitsets.groupBy("item").agg(
            F.sum(bit_count("bits")).alias("baskets"), fingerprint.alias("class")
        )
    )

    small_basket_pairs = materialize(
        _count_pairs(_generate_pairs(basket_items.filter(isnull("number"))))
    )
    candidates = _add_large_basket_counts(small_basket_pairs, bitsets, items).union(
        _large_basket_candidates(bitsets, items, top_n, tile_size)
    )
    return _top_pairs_per_item(
        candidates.groupBy("item", "other").agg(F.max("shared").alias("shared")), top_n
    )


def _top_pairs_per_item(pairs: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_key(pairs, ["item"], [desc("shared"), asc("other")], top_n, "rank")


def _with_row_index(
    df: DataFrame, keys: list[str], order_by: list[str], index_col: str
) -> DataFrame:
    return look_back_in_blocks(
        df, keys, order_by, **{index_col: sum_before(lit(1))}
    ).fillna(0, [index_col])


def _generate_pairs(basket_items: DataFrame) -> DataFrame:
    other_items = basket_items.select("basket", col("item").alias("other"))
    pairs = basket_items.join(other_items, "basket").filter(col("item") != col("other"))
    return pairs.select("item", "other", lit(1).alias("shared"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _add_large_basket_counts(
    pairs: DataFrame, bitsets: DataFrame, items: DataFrame
) -> DataFrame:
    """Add shared large baskets to each pair's count, joining from the bitsets of the less frequent item."""
    fits = fits_broadcast(bitsets)
    pairs_with_counts = pairs
    for side in ("item", "other"):
        basket_counts = items.select(
            col("item").alias(side), col("baskets").alias(f"of_{side}")
        )
        pairs_with_counts = lookup(
            pairs_with_counts, basket_counts, [side], skewed_like=pairs, fits=fits
        )
    by_frequency = expr(
        "if(of_item < of_other, array(item, other), array(other, item))"
    )
    df = pairs_with_counts.dropna().select(
        "item", "other", by_frequency[0].alias("rare"), by_frequency[1].alias("common")
    )
    for side, join_keys in (("rare", ["rare"]), ("common", ["common", "word"])):
        df = lookup(
            df if fits else materialize(df),
            bitsets.toDF(side, "word", f"{side}_bits"),
            join_keys,
            fits=fits,
        )
    return _count_pairs(
        pairs.union(
            df.selectExpr("item", "other", "bit_count(rare_bits & common_bits)")
        )
    )


def _large_basket_candidates(
    bitsets: DataFrame, items: DataFrame, top_n: int, tile_size: int
) -> DataFrame:
    """Return candidates that include each item's ``top_n`` co-occurring items, counting large baskets only."""
    top_n_with_self = top_n + 1
    representatives = materialize(
        top_n_per_key(items, ["class"], [asc("item")], top_n_with_self, "nth")
    )
    set_bits = explode(
        expr("filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)")
    ).alias("bit")
    memberships = (
        lookup(bitsets, representatives.drop("class"), ["item"])
        .dropna()
        .select("*", set_bits)
    )
    with_sort_key = memberships.withColumn("frequent_first", -col("baskets"))
    memberships = materialize(
        _with_row_index(
            with_sort_key, ["word", "bit"], ["frequent_first", "item"], "place"
        )
    )

    queries = memberships.filter("nth = 1")
    initial_queries = queries.withColumns({"bar": lit(0), "bar_item": col("item")})
    initial_pairs = _count_shared_baskets_by_tile(
        initial_queries,
        memberships.filter(col("place") < max(INITIAL_PARTNERS, top_n_with_self)),
        tile_size,
    )
    cutoff_pairs = _top_pairs_per_item(initial_pairs, top_n_with_self).filter(
        col("rank") == top_n_with_self
    )
    thresholds = materialize(
        cutoff_pairs.selectExpr("item", "shared AS bar", "other AS bar_item")
    )
    queries_with_thresholds = lookup(queries, thresholds, ["item"]).fillna(0, ["bar"])
    top_pairs = _top_pairs_per_item(
        _count_shared_baskets_by_tile(queries_with_thresholds, memberships, tile_size),
        top_n_with_self,
    )

    class_candidates = materialize(
        top_pairs.join(representatives, "item").select("class", "other", "shared")
    )
    return (
        lookup(items, class_candidates, ["class"])
        .filter(col("item") != col("other"))
        .select("item", "other", "shared")
    )


def _count_shared_baskets_by_tile(
    queries: DataFrame, candidates: DataFrame, tile_size: int
) -> DataFrame:
    """Count baskets shared by ``queries`` and ``candidates``. Only pairs below the threshold may be undercounted."""

    def meets_threshold(shared: Column, other_col: str) -> Column:
        return (shared > col("bar")) | (
            (shared == col("bar")) & (col(other_col) <= col("bar_item"))
        )

    basket_keys = ["word", "bit"]
    tile_keys = ["word", "bit", "row", "slice"]
    queries = queries.withColumn("row", expr(f"place DIV {tile_size}"))
    candidates = candidates.selectExpr(
        *basket_keys,
        "item AS other",
        "bits AS other_bits",
        "baskets AS other_baskets",
        f"place DIV {tile_size} AS slice",
    )
    slice_bounds = candidates.groupBy(*basket_keys, "slice").agg(
        F.max("other_baskets").alias("most"), F.min("other").alias("least")
    )
    tile_rows = queries.select(*basket_keys, "row").distinct()
    left = lookup(queries, slice_bounds, basket_keys).filter(
        meets_threshold(least("baskets", "most"), "least")
    )
    right = lookup(candidates, tile_rows, basket_keys)

    common_bits = col("bits").bitwiseAND(col("other_bits"))
    is_first_common = common_bits.bitwiseAND(expr("~shiftleft(-1L, bit)")) == 0
    max_remaining_shared = least(
        col("baskets") - bit_count("bits"),
        col("other_baskets") - bit_count("other_bits"),
    )
    num_partitions = settings.get_parallelism(queries.sparkSession)
    joined = left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )
    eligible_pairs = joined.filter(
        is_first_common
        & meets_threshold(bit_count(common_bits) + max_remaining_shared, "other")
    )
    return _count_pairs(
        eligible_pairs.select("item", "other", bit_count(common_bits).alias("shared"))
    )
