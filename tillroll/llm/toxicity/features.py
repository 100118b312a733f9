"""Feature extraction for the toxicity classifier: unigrams, bigrams and stems, plus repetition indicators.

Features are binary and not normalized by length, so one insult has the same weight in long and short texts.
Stems let the inflected forms of a word share learned weights. Repetition is a separate feature, which
distinguishes sustained abuse from an accidental match with a slur.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.words import Hashes, Words, distinct, ngrams, text_slices

ENDING_BYTES = (1, 2, 3)
SHORTEST_STEM = 4
_FILTER_BITS = 20
_ONLY_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def _feature_occurrences(texts: pa.Array) -> Iterator[tuple[int, Hashes]]:
    """Yield the text count and the hashes of all feature occurrences for each batch of ``texts``."""
    decoded = pa.array(
        [
            text.decode(errors="replace")
            for batch in text_slices(texts)
            for text in batch
        ],
        pa.large_string(),
    )
    for batch in text_slices(
        pc.replace_substring_regex(pc.utf8_lower(decoded), _OTHER_PUNCTUATION, " ")
    ):
        words = Words(batch, _ONLY_ALPHANUMERIC)
        tokens = words.hashes()
        feature_groups = [
            tokens,
            ngrams(tokens, 2),
            *(
                words.stems(suffix_bytes, SHORTEST_STEM)
                for suffix_bytes in ENDING_BYTES
            ),
        ]
        yield len(batch), Hashes(*map(np.concatenate, zip(*feature_groups)))


def _group_features_by_text(
    hashes: np.ndarray, text_indices: np.ndarray, text_count: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct hashes with the lowest bit cleared, plus a copy with it set for repeated hashes."""
    order = np.argsort(text_indices, kind="stable")
    groups = np.split(
        hashes.view(np.int64)[order] & ~1,
        np.searchsorted(text_indices[order], np.arange(1, text_count)),
    )
    for text_hashes in map(np.sort, groups[:text_count]):
        text_hashes[1:] |= text_hashes[1:] == text_hashes[:-1]
        yield distinct(text_hashes)


def extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct feature hashes of each text. A null text yields an empty array."""
    for text_count, (hashes, text_indices) in _feature_occurrences(texts):
        yield from _group_features_by_text(hashes, text_indices, text_count)


def extract_feature_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of each text's features in the sorted ``vocabulary``, skipping unknown features."""
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[vocabulary.view(np.uint64) >> (64 - _FILTER_BITS)] = True
    for text_count, (hashes, text_indices) in _feature_occurrences(texts):
        prefix_matches = np.flatnonzero(prefix_filter[hashes >> (64 - _FILTER_BITS)])
        for candidates in _group_features_by_text(
            hashes[prefix_matches], text_indices[prefix_matches], text_count
        ):
            indices = vocabulary.searchsorted(candidates).astype(np.int32)
            yield indices[vocabulary.take(indices, mode="clip") == candidates]
