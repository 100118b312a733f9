"""Quality-based document selection with importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed n-gram counts, one on the target text and one on the full raw
corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.

The method assumes fixed-length passages. Summing log ratios over whole documents would rank a book on a
rare topic below three words of junk, so the log weight is computed from all of a document's n-grams and
then normalized to a standard passage length.

In addition to word unigrams and bigrams, the models count word *shape* n-grams. These distinguish prose from
all-caps text, symbol noise, menus and repeated words in any language, even with only a few dozen target documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillroll.llm.batches import arrow_batch_udf, limit_arrow_batch_size
from tillroll.llm.tables import sample_labels
from tillroll.llm.words import CASE_PRESERVING_TABLE, Hashes, Words, ngrams, text_slices
from tillroll.operators.ordered import look_back_in_blocks, sum_before
from tillroll.scratch import materialize

FAMILY_BITS = 13  # Bucket index bits per feature family. Words and shapes use separate bucket ranges.
BUCKETS = 2 << FAMILY_BITS
PRIOR_NGRAMS = 8.0
MIN_LIKELIHOOD_RATIO = 0.5
PASSAGE_NGRAMS = 512  # About 128 words.

# Log ratios are quantized to this step so that a document's sum does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-16

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".,;:'\"()-", "!?")
_SYMBOL_BIT = 1 << len(_CHARACTER_CLASSES)
_CLASS_BITS = np.zeros(256, np.uint8)
_CLASS_BITS[:128] = _SYMBOL_BIT
_CLASS_BITS[ord(" ")] = 0
for _place, _members in enumerate(_CHARACTER_CLASSES):
    _CLASS_BITS[list(_members.encode())] = 1 << _place


def _word_shapes(words: Words, hashes: np.ndarray) -> Hashes:
    """Encode each word's character classes, whether it is short, and whether it repeats the previous word."""
    shapes = (
        np.bitwise_or.reduceat(_CLASS_BITS[words.data], words.starts).astype(np.uint64)
        << 2
    )
    shapes += (words.ends - words.starts <= 3) * np.uint64(2)
    shapes[1:] += (hashes[1:] == hashes[:-1]) & (words.texts[1:] == words.texts[:-1])
    return Hashes(shapes, words.texts)


def bucketed_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket and text index of every occurrence."""
    words = Words(texts, CASE_PRESERVING_TABLE)
    tokens = words.hashes()
    for family, sequence in enumerate((tokens, _word_shapes(words, tokens.values))):
        for length in (1, 2):
            hashes, text_ids = ngrams(sequence, length)
            yield (hashes >> (64 - FAMILY_BITS)).astype(np.intp) + (
                family << FAMILY_BITS
            ), text_ids


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw corpus probability."""

    log_ratios: np.ndarray

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Add ``n_ngrams`` and the per-passage ``log_weight``, which is null if the text is null or has no words."""
        log_ratios = self.log_ratios

        @arrow_batch_udf("n_ngrams bigint, log_weight double")
        def compute_importance(texts: pa.Array) -> pa.Array:
            counts, sums = [], []
            for chunk in text_slices(texts):
                features = list(bucketed_ngrams(chunk))
                counts.append(
                    sum(np.bincount(rows, minlength=len(chunk)) for _, rows in features)
                )
                sums.append(
                    sum(
                        np.bincount(rows, log_ratios[buckets], len(chunk))
                        for buckets, rows in features
                    )
                )
            n_ngrams = np.concatenate(counts)
            per_passage = (
                np.concatenate(sums) * PASSAGE_NGRAMS / np.maximum(n_ngrams, 1)
            )
            log_weights = pa.array(per_passage, pa.float64(), mask=n_ngrams == 0)
            return pa.StructArray.from_arrays(
                [pa.array(n_ngrams), log_weights], ["n_ngrams", "log_weight"]
            )

        result = compute_importance(col("text"))
        return documents.withColumns(
            {"n_ngrams": result["n_ngrams"], "log_weight": result["log_weight"]}
        )


def fit_importance(
    documents: DataFrame, targets: DataFrame, max_targets: int = 1_000_000
) -> ImportanceModel:
    """Fit the target and raw models in one pass. ``targets`` lists the ``doc_id`` of each example document.

    The raw model uses all documents; the target model uses a deterministic sample of up to ``max_targets``.
    Low-count buckets are smoothed towards a ratio of 1, so all weights are equal if there are no targets.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sampled_targets = sample_labels(
        targets.select("doc_id", lit(1).alias("target")), "target", max_targets
    )
    labeled = documents.select("doc_id", "text").join(
        broadcast(sampled_targets), "doc_id", "left"
    )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for total, mask in zip(
                counts, (batch["label"].is_valid(), batch["label"].is_null())
            ):
                for chunk in text_slices(batch["text"].filter(mask)):
                    total += sum(
                        np.bincount(buckets, minlength=BUCKETS)
                        for buckets, _ in bucketed_ngrams(chunk)
                    )
        yield pa.record_batch(
            {
                "bucket": np.arange(BUCKETS),
                "target": counts[0],
                "raw": counts.sum(axis=0),
            }
        )

    totals = (
        labeled.select("text", "label")
        .mapInArrow(count_buckets, "bucket bigint, target bigint, raw bigint")
        .filter("raw > 0")
        .groupBy("bucket")
        .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .toArrow()
    )
    bucket_ids, target_counts, raw_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(1, raw_counts.sum()))
    log_ratios = np.zeros(BUCKETS)
    log_ratios[bucket_ids] = np.log(
        (target_counts + PRIOR_NGRAMS) / (expected_counts + PRIOR_NGRAMS)
    )
    return ImportanceModel(
        np.round(log_ratios / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    )


def gumbel_key(seed: int = 0) -> Column:
    """Return ``log_weight`` plus standard Gumbel noise, derived from ``doc_id`` so retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return col("log_weight") - F.log(-F.log(uniform))


def count_target_like_documents(
    weights: DataFrame, min_ratio: float = MIN_LIKELIHOOD_RATIO
) -> int:
    """Count documents whose geometric mean n-gram likelihood ratio (target to raw) is at least ``min_ratio``."""
    return weights.filter(col("log_weight") >= PASSAGE_NGRAMS * log(min_ratio)).count()


def in_gumbel_top_k(weights: DataFrame, k: int | None = None, seed: int = 0) -> Column:
    """Return whether a scored row's Gumbel key is in the top ``k`` of the materialized ``weights`` table.

    ``k`` defaults to :func:`count_target_like_documents`. Rows with a null weight are never selected. All rows
    tied with the last selected row, such as its duplicates, are included.
    """
    k = count_target_like_documents(weights) if k is None else k
    key_counts = (
        weights.select((-gumbel_key(seed)).alias("highest_first"))
        .dropna()
        .groupBy("highest_first")
        .count()
    )
    ranked = look_back_in_blocks(
        key_counts, [], ["highest_first"], ahead=sum_before(col("count"))
    )
    threshold = (
        ranked.filter(coalesce("ahead", lit(0)) < k)
        .agg(-F.max("highest_first"))
        .first()[0]
    )
    return coalesce(
        gumbel_key(seed) >= (inf if threshold is None else threshold), lit(False)
    )


def score_quality(
    documents: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_ngrams``, ``log_weight``, ``gumbel_key`` and a ``selected`` flag for each row."""
    weights = _materialize_weights(documents, model)
    return weights.withColumns(
        {"gumbel_key": gumbel_key(seed), "selected": in_gumbel_top_k(weights, k, seed)}
    )


def resample(
    documents: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows selected by :func:`score_quality`. Weights are recomputed to avoid shuffling the texts."""
    is_selected = in_gumbel_top_k(_materialize_weights(documents, model), k, seed)
    rows = documents.select(struct("*").alias("row"), "doc_id", "text")
    return model.weigh(rows).filter(is_selected).select("row.*")


def _materialize_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    return materialize(model.weigh(documents.select("doc_id", "text")).drop("text"))
