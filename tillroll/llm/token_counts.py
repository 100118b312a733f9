"""Compute exact corpus token counts for every context limit at once.

Documents are tokenized once and counted by length. The histogram is tiny, because ``n`` distinct lengths
require about ``n^2 / 2`` tokens, and its suffix sums answer all subsequent queries without rereading the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, greatest, lit

from tillroll.operators.ordered import look_back_in_blocks, previous, sum_before
from tillroll.scratch import materialize


def length_histogram(documents: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, always including 0. Null lengths count as 0.

    =====================  ================================================================
    ``documents``          number of documents of this length, including duplicates
    ``next_length``        next larger length; null in the last row
    ``longer_documents``   number of longer documents, which this limit would truncate
    ``longer_tokens``      total tokens in those longer documents
    ``truncated_tokens``   tokens remaining after truncating all documents to this length
    ``total_documents``    total document count; 0 for an empty table
    ``total_tokens``       total token count
    =====================  ================================================================
    """
    lengths = documents.select(
        coalesce(length.cast("bigint"), lit(0)).alias("length"), lit(1).alias("count")
    )
    zero_bucket = documents.sparkSession.range(0, 1, numPartitions=1).select(
        "id", lit(0)
    )
    counts = materialize(
        lengths.union(zero_bucket)
        .groupBy("length")
        .agg(F.sum("count").alias("documents"))
    )
    tokens = col("length") * col("documents")
    total_documents, total_tokens = counts.agg(
        F.sum("documents"), F.sum(tokens)
    ).first()

    suffix_sums = look_back_in_blocks(
        counts.withColumn("longest_first", -col("length")),
        [],
        ["longest_first"],
        next_length=previous(col("length")),
        longer_documents=sum_before(col("documents")),
        longer_tokens=sum_before(tokens),
    ).fillna(0, ["longer_documents", "longer_tokens"])
    lost_tokens = col("longer_tokens") - col("length") * col("longer_documents")
    return suffix_sums.drop("longest_first").withColumns(
        {
            "truncated_tokens": total_tokens - lost_tokens,
            "total_documents": lit(total_documents).cast("bigint"),
            "total_tokens": lit(total_tokens).cast("bigint"),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_documents``, ``kept_tokens`` and ``lost_tokens`` for each non-negative context ``limit``."""
    matching_limits = F.filter(
        lit(list(limits)).cast("array<bigint>"),
        lambda limit: (limit >= col("length"))
        & coalesce(limit < col("next_length"), lit(True)),
    )
    kept_tokens = col("truncated_tokens") + (col("limit") - col("length")) * col(
        "longer_documents"
    )
    return histogram.withColumn("limit", explode(matching_limits)).select(
        "limit",
        col("longer_documents").alias("cut_documents"),
        kept_tokens.alias("kept_tokens"),
        (col("total_tokens") - kept_tokens).alias("lost_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank ``length`` quantile per probability (``share``) in [0, 1]; no rows for an empty corpus."""
    cumulative_count = col("total_documents") - col("longer_documents")

    def is_in_bucket(probability: Column) -> Column:
        rank = greatest(
            ceil(probability.cast("decimal(13, 12)") * col("total_documents")), lit(1)
        )
        return rank.between(cumulative_count - col("documents") + 1, cumulative_count)

    matching_probabilities = F.filter(
        lit([float(p) for p in probabilities]).cast("array<double>"), is_in_bucket
    )
    return histogram.select(explode(matching_probabilities).alias("share"), "length")
