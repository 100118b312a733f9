"""Vectorized tokenization and word hashing for batches of texts, shared by the Python tasks."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Byte translation tables. Any byte mapped to a space acts as a word delimiter.
CASE_PRESERVING_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
ASCII_LOWERCASE_TABLE = CASE_PRESERVING_TABLE.translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)

_HASH_BASE = 0x9E3779B97F4A7C15


class Hashes(NamedTuple):
    """64-bit hashes of text fragments, each paired with the index of its source text in the batch."""

    values: np.ndarray
    texts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in batches of about ``target_bytes``. Nulls become empty, and texts are never split."""
    batch, batch_bytes = [], 0
    for value in texts.cast(pa.large_binary()):
        batch.append(value.as_py() or b"")
        batch_bytes += len(batch[-1])
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch or not len(texts):
        yield batch


class Words:
    """A tokenized batch of texts, with each word stored as offsets into a single byte array."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = self.data != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        cumulative_word_counts = np.searchsorted(
            self.starts, np.cumsum([len(text) + 1 for text in texts])
        )
        self.texts = np.repeat(
            np.arange(len(texts)), np.diff(cumulative_word_counts, prepend=0)
        )

        # A word's polynomial hash is a difference of prefix sums, rescaled to be independent of its start offset.
        powers = np.cumprod(np.full(len(self.data), _HASH_BASE, np.uint64))
        self._running = np.cumsum((self.data + np.uint64(1)) * powers)
        self._scale = powers[::-1][self.starts] * np.uint64(
            pow(_HASH_BASE, -len(self.data), 2**64)
        )

    def hashes(self) -> Hashes:
        return self._hash(slice(None), self.ends)

    def stems(self, suffix_bytes: int, min_stem_bytes: int) -> Hashes:
        """Hash each word without its last ``suffix_bytes`` bytes, skipping stems shorter than ``min_stem_bytes``.

        The hashes are inverted so that a stem does not collide with the identical whole word.
        """
        word_indices = np.flatnonzero(
            self.ends - self.starts >= min_stem_bytes + suffix_bytes
        )
        values, text_indices = self._hash(
            word_indices, self.ends[word_indices] - suffix_bytes
        )
        return Hashes(~values, text_indices)

    def _hash(self, word_indices: slice | np.ndarray, ends: np.ndarray) -> Hashes:
        sums = self._running[ends - 1] - self._running[self.starts[word_indices] - 1]
        return Hashes(mix64(sums * self._scale[word_indices]), self.texts[word_indices])


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine ``hash_arrays`` element-wise into one order-sensitive hash per position."""
    combined = np.ones(hash_arrays[0].shape, np.uint64)
    for hashes in hash_arrays:
        combined *= np.uint64(_HASH_BASE)
        combined += hashes
    return mix64(combined)


def ngrams(tokens: Hashes, length: int) -> Hashes:
    """Hash every n-gram of ``length`` tokens that does not cross a text boundary."""
    count = max(0, len(tokens.values) - length + 1)
    in_same_text = tokens.texts[:count] == tokens.texts[length - 1 :]
    values = combine_hashes(
        [tokens.values[offset : offset + count] for offset in range(length)]
    )
    return Hashes(values[in_same_text], tokens.texts[:count][in_same_text])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
