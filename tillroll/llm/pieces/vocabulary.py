"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX = 3, 24, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"
UNKNOWN_MARK = " ⁇ "


@dataclass(frozen=True)
class Vocabulary:
    """A model's vocabulary. ``ids`` and ``scores`` cover normal pieces; ``surfaces`` holds each id's decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    is_bpe: bool
    adds_leading_space: bool

    def ids_of(self, piece: str) -> list[int]:
        """Return the token ids for a piece. Out-of-vocabulary characters use byte fallback if the model supports it."""
        if piece in self.ids:
            return [self.ids[piece]]
        return (
            [self.byte_ids[byte] for byte in piece.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )


def read_vocabulary(model: bytes) -> Vocabulary:
    """Read a unigram or BPE model. Models with user-defined symbols or trailing space marks are refused."""
    fields = list(_iter_protobuf_fields(model))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE) or trainer.get(
        _SPACE_AS_SUFFIX
    ):
        raise ValueError(
            "only unigram and BPE models that mark the start of a word are supported"
        )

    ids = {}
    scores = {}
    surfaces = []
    byte_ids = {}
    unknown_id = 0
    for piece_id, piece in enumerate(
        dict(_iter_protobuf_fields(body)) for number, body in fields if number == _PIECE
    ):
        text = piece[_TEXT].decode()
        piece_type = piece.get(_KIND, _NORMAL)
        if piece_type == _NORMAL:
            ids[text], (scores[text],) = piece_id, struct.unpack(
                "<f", piece.get(_SCORE, bytes(4))
            )
            surfaces.append(text.replace(SPACE_MARK, " ").encode())
        elif piece_type == _BYTE:
            byte = int(text.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        elif piece_type == _UNKNOWN:
            unknown_id = piece_id
            surfaces.append(UNKNOWN_MARK.encode())
        elif piece_type == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(
                f"user-defined and unused pieces such as {text!r} are not supported"
            )
    is_bpe = trainer.get(_MODEL_TYPE) == _BPE
    return Vocabulary(
        ids,
        scores,
        surfaces,
        byte_ids,
        unknown_id,
        is_bpe,
        bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value, shift = 0, 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[position : position + length]
            position += length
