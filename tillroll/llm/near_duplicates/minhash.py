"""Shingling, MinHash sketches, and the approximate and exact similarity checks run on each tile."""

from dataclasses import dataclass
from itertools import accumulate
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tillroll.llm.batches import arrow_batch_udf
from tillroll.llm.words import (
    ASCII_LOWERCASE_TABLE,
    Words,
    combine_hashes,
    distinct,
    ngrams,
    mix64,
    text_slices,
)

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or all words of a shorter text. The band count and the required number of signature matches are each
    chosen to keep the false negative probability below ``miss_chance`` for a pair exactly at the threshold.
    That probability drops sharply above the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100:
            raise ValueError("the similarity must be between 1 and 99 percent")

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_chance) / log(1 - (self.percent / 100) ** self.band_rows)
        )

    @property
    def hash_count(self) -> int:
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return the required number of matching MinHash values: the binomial quantile at ``miss_chance``."""
        n, p = self.hash_count, self.percent / 100
        probabilities = (
            exp(
                lgamma(n + 1)
                - lgamma(k + 1)
                - lgamma(n - k + 1)
                + k * log(p)
                + (n - k) * log(1 - p)
            )
            for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(probabilities))
            if cdf > self.miss_chance
        )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order."""
        words = Words(texts, ASCII_LOWERCASE_TABLE).hashes()
        shingles = ngrams(words, self.shingle_words)
        boundaries = np.arange(1, len(texts))
        words_by_text = np.split(words.values, np.searchsorted(words.texts, boundaries))
        shingles_by_text = np.split(
            shingles.values, np.searchsorted(shingles.texts, boundaries)
        )
        return [
            (
                combine_hashes(list(tokens[:, None]))
                if 0 < len(tokens) < self.shingle_words
                else distinct(text_shingles)
            )
            for _, tokens, text_shingles in zip(texts, words_by_text, shingles_by_text)
        ]

    def shingles(self, text: Column) -> Column:
        """Return an array column of the text's distinct shingle hashes."""

        @arrow_batch_udf("array<bigint>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            sets = [
                hashes.view(np.int64)
                for chunk in text_slices(texts)
                for hashes in self.shingle_sets(chunk)
            ]
            return pa.array(sets, pa.list_(pa.int64()))

        return hash_shingles(text)

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every hash function ``(a * x + b) % 2**32``. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in sets], np.intp)
        result = np.zeros((len(sets), self.hash_count), np.uint32)
        if sizes.any():
            values = np.concatenate(sets).astype(np.uint32)
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            coefficients = (
                mix64(np.arange(1, 2 * self.hash_count + 1, dtype=np.uint64)).astype(
                    np.uint32
                )
                | 1
            )
            min_hashes = [
                np.minimum.reduceat(values * a + b, starts)
                for a, b in coefficients.reshape(-1, 2)
            ]
            result[sizes > 0] = np.transpose(min_hashes)
        return result

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's ``n_shingles``, shingle set ``digest``, ``signature`` and LSH ``bands``.

        The signature stores one byte of each MinHash value, and each band hashes ``band_rows`` full values.
        The digest is null if the text is null or has no words.
        """

        def build_sketches(texts: list[bytes]) -> pa.Array:
            sets = self.shingle_sets(texts)
            minima = self.minima(sets)
            bands = combine_hashes(
                [minima[:, row :: self.band_rows] for row in range(self.band_rows)]
            )
            columns = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                    pa.binary(),
                ),
                "signature": pa.array(
                    [signature.tobytes() for signature in minima.astype(np.uint8)],
                    pa.binary(),
                ),
                "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        @arrow_batch_udf(
            "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
        )
        def min_hash(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [build_sketches(chunk) for chunk in text_slices(texts)]
            )

        return min_hash(text)

    def similar_texts(self, texts: list[bytes], probes: np.ndarray) -> np.ndarray:
        """Return a probe-by-text match mask using exact Jaccard similarity, computed with matrix products."""
        sets = [
            s
            for chunk in text_slices(pa.array(texts, pa.large_binary()))
            for s in self.shingle_sets(chunk)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values = values[order]
        text_ids = np.repeat(np.arange(len(sets)), sizes)[order]

        # Only shingles that occur in at least two texts get a matrix column.
        is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        text_ids = text_ids[is_shared]
        columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
        column_count = columns[-1] + 1 if len(columns) else 0
        block_width = max(1, _MAX_MATRIX_CELLS // len(sets))
        overlaps = np.zeros((len(probes), len(sets)), np.int64)
        for start in range(0, column_count, block_width):
            block = slice(*np.searchsorted(columns, [start, start + block_width]))
            matrix = np.zeros(
                (len(sets), min(block_width, column_count - start)), np.float32
            )
            matrix[text_ids[block], columns[block] - start] = 1
            overlaps += (matrix[probes] @ matrix.T).astype(np.int64)
        overlaps[np.arange(len(probes)), probes] = sizes[probes]
        return 100 * overlaps >= self.percent * (sizes[probes, None] + sizes - overlaps)


def agreeing_signatures(
    least: int, signatures: list[bytes], probes: np.ndarray
) -> np.ndarray:
    """Return a probe-by-signature mask of the pairs that match in ``least`` or more positions."""
    matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    step = max(1, _MAX_MATRIX_CELLS // matrix.size)
    blocks = (
        matrix[probes[start : start + step], None] == matrix
        for start in range(0, len(probes), step)
    )
    return np.concatenate(
        [matches.sum(axis=2, dtype=np.int32) >= least for matches in blocks]
    )
