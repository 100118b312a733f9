"""Weighted source mixing with exact token budgets.

Each source's documents are ordered pseudo-randomly by a content hash and consumed in that order, over
multiple epochs if needed, until the source's token budget is exhausted. Only the cutoff has to be computed,
using prefix sums over keys and sizes, so the texts are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillroll import settings
from tillroll.llm.tables import pack_rows, unpack_rows, join_lookup
from tillroll.operators.ordered import look_back_in_blocks, sum_before
from tillroll.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANGES_PER_TASK = 8


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate ``text`` after its first ``max_words`` words."""
    words_with_leading_space = split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return array_join(F.slice(words_with_leading_space, 1, max_words.cast("int")), "")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, null last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("unnamed", col("source").isNull())
    )
    ranked = look_back_in_blocks(
        sources, [], ["unnamed", "source"], earlier=sum_before(lit(1))
    )
    pattern_index = coalesce("earlier", lit(0)) % len(pattern)
    return ranked.select(
        "source",
        lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate ``total_share`` of the total size by weight, returning ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources until none exceeds its cap. Sources with a missing, null or non-positive weight get a target of 0.
    """
    weight = col("weight")
    size = col("source_size")
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(
            weights.select("source", weight.cast("double")).filter(weight > 0),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            coalesce(F.max(weight), lit(0.0)).alias("weight"),
        )
        .filter(size.isNotNull())
    )
    cap, scale = size * float(max_epochs), 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum(size) * float(total_share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", size, least(cap, weight * scale).alias("target")
            )
        scale = next_scale


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (tokens sampled from the row across all epochs).

    ``weights`` has ``source`` and ``weight`` columns; see :func:`compute_source_targets`. ``size`` is a document's
    token count and defaults to its word count. Per source, ``taken`` sums to the target, rounded to a whole token.

    Null is treated as a separate source. A null text or size counts as 0 and contributes no tokens. Rows with
    the same ID and text are adjacent in the sampling order and are counted separately.
    """
    rows = pack_rows(
        documents,
        source=col("source"),
        key=xxhash64(lit(seed), "doc_id", "text"),
        size=(
            word_count(col("text"))
            if size is None
            else greatest(size.cast("bigint"), lit(0))
        ),
    )
    sizes = materialize(rows.drop("row"))
    budget = F.round("target").cast("bigint")
    source_size = greatest("source_size", lit(1))
    budgets = compute_source_targets(
        sizes, weights, total_share, max_epochs
    ).withColumns(
        {
            "epochs": call_function("div", budget, source_size),
            "rest": budget % source_size,
        }
    )
    plan = materialize(
        join_lookup(budgets, materialize(_find_epoch_cutoffs(sizes, budgets)), "source")
    )

    joined = join_lookup(rows, plan, "source")
    at_cutoff = col("key").eqNullSafe(col("cut_key"))
    if plan.filter("rows_at_cut > 1").isEmpty():
        mixed = joined.withColumn("ahead", lit(0))
    else:
        mixed = (
            joined.filter(~at_cutoff)
            .withColumn("ahead", lit(0))
            .unionByName(_order_tied_rows(joined.filter(at_cutoff)))
        )

    last_epoch_tokens = (
        when(col("key") < col("cut_key"), col("size"))
        .when(
            at_cutoff,
            greatest(least("size", col("left_at_cut") - col("ahead")), lit(0)),
        )
        .otherwise(0)
    )
    mixed = mixed.withColumn("taken", col("epochs") * col("size") + last_epoch_tokens)
    return unpack_rows(mixed, ["size", "source_size", "target", "taken"])


def _order_tied_rows(tied: DataFrame) -> DataFrame:
    """Order any number of rows tied at their source's cutoff key, adding the preceding token count as ``ahead``."""
    sort_keys = {
        "content": xxhash64(col("row").cast("string")),
        "copy": monotonically_increasing_id(),
    }
    summed = look_back_in_blocks(
        tied.withColumns(sort_keys),
        ["source"],
        list(sort_keys),
        ahead=sum_before(col("size")),
    )
    return summed.fillna(0, ["ahead"]).drop(*sort_keys)


def _find_epoch_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's last-epoch cutoff key, the number of rows with that key, and their remaining token budget.

    Keys are uniformly distributed, so their leading bits partition each source into even ranges. Prefix sums over
    the range totals locate the range containing the cutoff, and prefix sums within it locate the document.
    """
    range_bits = (
        RANGES_PER_TASK * settings.get_parallelism(sizes.sparkSession)
    ).bit_length()
    bucketed = sizes.withColumn(
        "range", struct("source", shiftright("key", 64 - range_bits).alias("bits"))
    )

    def find_cutoff(df: DataFrame, order_by: str) -> DataFrame:
        running_window = (
            Window.partitionBy("source")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        remaining_budget = (
            col("rest") - F.sum("size").over(running_window) + col("size")
        )
        return df.withColumn("rest", remaining_budget).filter(
            col("rest").between(0, col("size") - 1)
        )

    range_totals = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_totals = join_lookup(range_totals, budgets.select("source", "rest"), "source")
    cutoff_ranges = materialize(
        find_cutoff(range_totals, "range").select("range", "rest")
    )
    key_totals = (
        join_lookup(bucketed, cutoff_ranges, "range")
        .filter(col("rest").isNotNull())
        .groupBy("source", "key", "rest")
        .agg(F.sum("size").alias("size"), count("*").alias("rows_at_cut"))
    )
    return find_cutoff(key_totals, "key").selectExpr(
        "source", "key AS cut_key", "rows_at_cut", "rest AS left_at_cut"
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Expand the output of :func:`mix_sources`, which must be sized in words, into the mixed corpus.

    Returns one row per document and zero-based ``epoch``, with that epoch's word count as ``taken``. The
    document at a source's budget cutoff is truncated after the last word that fits.
    """
    rows = pack_rows(mixed.filter(col("taken") > 0)).withColumn(
        "epoch", explode(expr("sequence(0, int((row.taken - 1) DIV row.size))"))
    )
    size, text = col("row.size"), col("row.text")
    epoch_words = least(size, col("row.taken") - col("epoch") * size)
    text = when(epoch_words < size, truncate_to_words(text, epoch_words)).otherwise(
        text
    )
    return unpack_rows(
        rows.withColumns({"text": text, "taken": epoch_words}),
        ["text", "taken", "epoch"],
    )
