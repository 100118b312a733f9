"""Order MinHash fingerprints, a locality-sensitive hash for edit distance (Marçais et al., 2019).

A text is split into k-mers, each tagged with its occurrence number. For each of several random
permutations, the smallest few are selected, sorted by position in the text, and hashed as a tuple.
Two texts match on a tuple only if they share its k-mers with the same occurrence numbers and order.
Unlike with plain MinHash, reordered and repeated passages therefore lower the similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    lit,
    regexp_extract_all,
    zip_with,
)

from tillroll.llm.batches import arrow_batch_udf
from tillroll.llm.words import combine_hashes, mix64, text_slices

TUPLE_BYTES = 2
_PADDING = b"\xff" * 8  # 0xFF never occurs in valid UTF-8.
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``tuples`` tuples, each with ``tuple_length`` k-mers of ``kmer_bytes`` UTF-8 bytes."""

    kmer_bytes: int = 8
    tuple_length: int = 2
    tuples: int = 64

    def __post_init__(self):
        if not 1 <= self.kmer_bytes <= 8 or min(self.tuple_length, self.tuples) < 1:
            raise ValueError(
                "a k-mer has 1 to 8 bytes, and a fingerprint at least one tuple of one k-mer"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the binary fingerprint of the full text. Null is treated as an empty string."""

        @arrow_batch_udf("binary")
        def order_min_hash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.of_text(text) for chunk in text_slices(texts) for text in chunk],
                pa.binary(),
            )

        return order_min_hash(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching fingerprint tuples: 1 for identical texts, near 0 for unrelated ones."""

        def split_tuples(fingerprint: Column) -> Column:
            return regexp_extract_all(F.hex(fingerprint), lit(".." * TUPLE_BYTES), 0)

        matches = array_remove(
            zip_with(split_tuples(left), split_tuples(right), lambda a, b: a == b),
            False,
        )
        return array_size(matches) / self.tuples

    def of_text(self, text: bytes) -> bytes:
        kmers = self.kmers(text)
        positions = np.sort(self.smallest(hash_kmer_occurrences(kmers)), axis=1)
        return (
            combine_hashes(list(kmers[positions].T))
            .astype(f"<u{TUPLE_BYTES}")
            .tobytes()
        )

    def kmers(self, text: bytes) -> np.ndarray:
        """Hash the k-mer at each byte offset into the upper 32 bits. Trailing k-mers are padded."""
        windows = np.ndarray(max(1, len(text)), "<u8", text + _PADDING, strides=1)
        return mix64(windows << np.uint64(64 - 8 * self.kmer_bytes)) & ~_POSITION_MASK

    def smallest(self, elements: np.ndarray) -> np.ndarray:
        """Return the positions of the smallest elements under each random permutation.

        Each permutation ranks its own bin of the hash range first, so a single sort covers all of them. The
        remaining elements only need ranking when a bin has too few, as happens with short texts.
        """
        length = min(self.tuple_length, len(elements))
        elements = np.sort(elements)
        bin_ids = (elements >> 32) * np.uint64(self.tuples) >> 32
        bounds = np.searchsorted(bin_ids, np.arange(self.tuples + 1, dtype=np.uint64))
        selected = elements.take(bounds[:-1, None] + np.arange(length), mode="clip")
        sparse_bins = np.flatnonzero(np.diff(bounds) < length).astype(np.uint64)
        if len(sparse_bins):
            ranks = mix64(elements & ~_POSITION_MASK | sparse_bins[:, None]) * (
                bin_ids != sparse_bins[:, None]
            )
            selected[sparse_bins] = elements[
                np.argpartition(ranks, length - 1, axis=1)[:, :length]
            ]
        return selected & _POSITION_MASK


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Pack a hash of each (k-mer, occurrence number) into the upper 32 bits and its position into the lower 32."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_kmers = np.sort(kmers | positions)
    hashes = sorted_kmers & ~_POSITION_MASK
    run_starts = positions.copy()
    run_starts[1:] *= hashes[1:] != hashes[:-1]
    occurrences = positions - np.maximum.accumulate(run_starts)
    return mix64(hashes | occurrences) & ~_POSITION_MASK | sorted_kmers & _POSITION_MASK


def with_fingerprints(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a deterministic ``fingerprint`` of each row's text without a shuffle. Null text is treated as empty."""
    return documents.withColumn("fingerprint", minhash.fingerprint(col("text")))
