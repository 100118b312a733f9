"""Encode and decode a corpus with a SentencePiece model. Neither operation requires a shuffle."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from tillroll.errors import TillrollError
from tillroll.filesystem import escape_glob
from tillroll.llm.batches import arrow_batch_udf
from tillroll.llm.pieces.viterbi import StreamingViterbi
from tillroll.llm.pieces.vocabulary import read_vocabulary
from tillroll.llm.words import text_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
ENCODE_BATCH_BYTES = 1 << 21
DECODE_BATCH_IDS = 1 << 19
SEGMENT_CACHE_SIZE = 1 << 18
_PAIR_BITS = 22


@dataclass(frozen=True)
class PieceTokenizer:
    """Column functions for one model. Token ids match those produced by the SentencePiece library."""

    model: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceTokenizer":
        """Load a model from any filesystem. Defaults to ``DEFAULT_MODEL`` in the local folder ``$TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise TillrollError(
                    "name a SentencePiece model file, or its folder in TOKENIZER_DIR"
                )
            path = (
                f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
            )
        model = bytes(
            spark.read.format("binaryFile").load(escape_glob(path)).first().content
        )
        read_vocabulary(model)
        return cls(model)

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Empty text gives an empty array; null gives null."""
        return self._from_ids(text, "array<int>", lambda ids, _: ids)

    def count(self, text: Column) -> Column:
        """Count the tokens that :meth:`encode` produces without sending the ids back to the JVM."""
        return self._from_ids(text, "int", lambda ids, _: ids.value_lengths())

    def encode_and_verify(self, text: Column) -> Column:
        """Return a struct of ``token_ids`` and ``round_trips``, which is true if the ids decode to the original text."""
        decoder = BatchDecoder(self.model)

        def verify_round_trip(ids: pa.Array, texts: pa.Array) -> pa.Array:
            round_trips = pc.equal(decoder.decode(ids), texts).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["token_ids", "round_trips"]
            )

        return self._from_ids(
            text, "token_ids array<int>, round_trips boolean", verify_round_trip
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text; null gives null.

        The result is the original text after model normalization, except that a literal ``▁`` becomes a space.
        Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
        """
        decoder = BatchDecoder(self.model)

        @arrow_batch_udf("string")
        def decode_pieces(rows: pa.Array) -> pa.Array:
            return decoder.decode(rows)

        return decode_pieces(ids)

    def _from_ids(
        self,
        text: Column,
        return_type: str,
        result_fn: Callable[[pa.Array, pa.Array], pa.Array],
    ) -> Column:
        # Python workers retain broadcast values across tasks, so the encoder and its caches are reused.
        model = self.model
        worker_cache = SparkSession.active().sparkContext.broadcast([])

        @arrow_batch_udf(return_type)
        def encode_pieces(texts: pa.Array) -> pa.Array:
            if not worker_cache.value:
                worker_cache.value.append(BatchEncoder(model))
            return result_fn(worker_cache.value[0].encode(texts), texts)

        return encode_pieces(text)


def with_token_ids(
    documents: DataFrame, tokenizer: PieceTokenizer, *, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus ``round_trips`` if ``verify`` is set. Null text gives null ids."""
    if verify:
        result = tokenizer.encode_and_verify(col("text"))
        encoded = documents.withColumns(
            {name: result[name] for name in ("token_ids", "round_trips")}
        )
    else:
        encoded = documents.withColumn("token_ids", tokenizer.encode(col("text")))
    return encoded.withColumn(
        "n_tokens", coalesce(array_size("token_ids"), lit(0)).cast("bigint")
    )


class BatchDecoder:
    """Decodes arrays of token ids by concatenating the bytes of their pieces."""

    def __init__(self, model: bytes):
        vocabulary = read_vocabulary(model)
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._unknown_id = vocabulary.unknown_id
        self._added = b" " if vocabulary.adds_leading_space else b""

    def decode(self, rows: pa.ListArray) -> pa.Array:
        splits = (
            np.flatnonzero(np.diff(_row_offsets(rows)[:-1] // DECODE_BATCH_IDS)) + 1
        )
        return pa.concat_arrays(
            [
                self._decode_slice(rows[start:end])
                for start, end in pairwise([0, *splits, len(rows)])
            ]
        )

    def _decode_slice(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(self._unknown_id).to_numpy()
        parts = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(_row_offsets(rows), parts, mask=rows.is_null()),
            b"",
        )
        texts = [
            text and text.removeprefix(self._added).decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())


class BatchEncoder:
    """Encodes batches of texts.

    All lattice paths converge between two characters that are never adjacent in any piece. Texts are split at
    these points into *segments*, mostly words. An LRU cache avoids rerunning Viterbi on recently seen segments.
    """

    def __init__(self, model: bytes):
        self._vocabulary = read_vocabulary(model)
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._viterbi = StreamingViterbi(
            self._vocabulary.scores, self._vocabulary.is_bpe
        )
        self._ids = lru_cache(SEGMENT_CACHE_SIZE)(self._encode_stretch)
        self._packed = lru_cache(SEGMENT_CACHE_SIZE)(self._pack)
        self._joined = np.zeros(1 << _PAIR_BITS, bool)
        pieces = list(self._vocabulary.scores)
        cross_piece_pairs = (
            np.cumsum([len(piece) for piece in pieces[:-1]], dtype=np.intp) - 1
        )
        self._joined[np.delete(_pair_hashes("".join(pieces)), cross_piece_pairs)] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, counts = zip(
            *map(self._encode_slice, text_slices(texts, ENCODE_BATCH_BYTES))
        )
        offsets = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(ids), mask=texts.is_null()
        )

    def _encode_stretch(self, segment: str) -> bytes:
        return b"".join(map(self._packed, self._viterbi.pieces(segment)))

    def _pack(self, piece: str) -> bytes:
        return np.array(self._vocabulary.ids_of(piece), np.int32).tobytes()

    def _encode_slice(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        normalized = [
            self._normalizer.normalize(text.decode(errors="replace")) for text in texts
        ]
        text_bounds = np.cumsum([0, *map(len, normalized)])
        segments, segment_bounds = self._stretches("".join(normalized), text_bounds)

        dict_array = segments.dictionary_encode()
        packed_ids = list(
            map(self._ids, dict_array.dictionary.to_numpy(zero_copy_only=False))
        )
        offsets = (
            np.cumsum([0, *map(len, packed_ids)], dtype=np.int32)
            // np.dtype(np.int32).itemsize
        )
        encoded = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        ).take(dict_array.indices)
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy()[
            np.searchsorted(segment_bounds, text_bounds)
        ]

        # Collapse consecutive unknown characters within a text into a single unknown piece.
        is_unknown = ids == self._vocabulary.unknown_id
        repeats = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, bounds
        )
        return np.delete(ids, repeats), np.diff(
            bounds - np.searchsorted(repeats, bounds)
        )

    def _stretches(
        self, characters: str, text_bounds: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self._joined[_pair_hashes(characters)]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        data = characters.encode() + b" "
        character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [None, pa.py_buffer(character_starts[bounds]), pa.py_buffer(data)]
        return (
            pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers),
            bounds,
        )


def _row_offsets(rows: pa.ListArray) -> np.ndarray:
    """Return each row's start offset in the flattened values, followed by the last row's end offset."""
    return np.cumsum(np.append(0, rows.value_lengths().fill_null(0)), dtype=np.int32)


def _pair_hashes(text: str) -> np.ndarray:
    """Return a small hash of each adjacent character pair. A collision only makes a segment longer."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) & np.uint32(
        (1 << _PAIR_BITS) - 1
    )
