import random
import struct
from itertools import islice, repeat

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_numbered_documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tillroll.frames import create_local_df
from tillroll.llm.pieces.tokenizer import BatchEncoder, PieceTokenizer, with_token_ids
from tillroll.llm.pieces.viterbi import StreamingViterbi
from tillroll.llm.pieces.vocabulary import UNKNOWN_MARK, read_vocabulary
from tillroll.llm.queries import encode_documents

NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


def build_unigram_model(*pieces: tuple[str, float, int]) -> bytes:
    """Serialize a SentencePiece unigram model protobuf from (text, score, piece type) tuples."""

    def encode_field(tag: bytes, payload: bytes) -> bytes:
        return tag + bytes([len(payload)]) + payload

    return b"".join(
        encode_field(
            b"\x0a",
            encode_field(b"\x0a", text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in (("<unk>", 0, UNKNOWN), *pieces)
    )


@pytest.fixture(scope="module")
def tokenizer(spark) -> PieceTokenizer:
    return PieceTokenizer.load(spark)


@pytest.fixture(scope="module")
def library(tokenizer) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=tokenizer.model)


@pytest.fixture(scope="module")
def encoder(tokenizer) -> BatchEncoder:
    return BatchEncoder(tokenizer.model)


@given(
    texts=st.lists(
        st.one_of(
            st.text(),
            st.text("ab =-.\n▁", max_size=80),
            st.text("etaoinshr é", max_size=80),
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_bpe_ids_match_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_merge_tie_breaking_on_repeated_characters_matches_sentencepiece(
    encoder, library
):
    texts = [
        character * length + suffix
        for character in " =a-"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_cache_eviction_does_not_change_token_ids(tokenizer, library, monkeypatch):
    monkeypatch.setattr("tillroll.llm.pieces.viterbi.REMEMBERED_ANSWERS", 50)
    text = random_text(random.Random(19), 500)
    assert BatchEncoder(tokenizer.model).encode(pa.array([text])).to_pylist() == [
        library.encode(text)
    ]


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(5)
    pieces = {"".join(rng.choices("abc▁", k=rng.randint(1, 5))) for _ in range(200)}
    model = build_unigram_model(
        *((piece, -rng.randint(1, 4000) / 256, NORMAL) for piece in sorted(pieces))
    )
    texts = [
        "".join(rng.choices("aaabbbccc  xy", k=rng.randint(0, 300))) for _ in range(300)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert BatchEncoder(model).encode(pa.array(texts)).to_pylist() == expected


def test_streaming_viterbi_yields_pieces_from_unbounded_word(tokenizer):
    char_stream = (character for word in repeat("understanding") for character in word)
    pieces = StreamingViterbi(
        read_vocabulary(tokenizer.model).scores, is_bpe=True
    ).pieces(char_stream)
    assert "".join(islice(pieces, 100)).startswith("understanding" * 10)


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        read_vocabulary(build_unigram_model(("<mask>", 0, USER_DEFINED)))


def test_edge_case_texts_round_trip(spark, tokenizer, library):
    encoded_df = with_token_ids(
        with_conflicting_columns(
            make_numbered_documents(spark, [*EDGE_CASE_TEXTS * 2, "  <s> </s> <0x41> "])
        ),
        tokenizer,
    )
    assert_input_columns_preserved(encoded_df)
    for row in encoded_df.withColumn(
        "decoded", tokenizer.decode(col("token_ids"))
    ).collect():
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert (row.decoded, row.n_tokens) == (row.text, len(row.token_ids or []))
    assert with_token_ids(make_numbered_documents(spark, []), tokenizer).collect() == []


def test_decode_handles_control_tokens_invalid_ids_and_partial_utf8(
    spark, tokenizer, library
):
    bos_id = library.bos_id()
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE3>")
    ids_df = create_local_df(
        spark, [([bos_id, word_id, None, -1, 10**6, lead_byte_id],)], "ids array<int>"
    )
    assert (
        ids_df.select(tokenizer.decode(col("ids"))).first()[0]
        == f"the{UNKNOWN_MARK * 3}�"
    )


def test_corpus_is_encoded_once_and_matches_sentencepiece(spark, shop_data, library):
    encoded_df = encode_documents(spark, shop_data)
    assert (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("encode_pieces")
        == 1
    )
    expected = {
        row["doc_id"]: (library.encode(row["text"]), True)
        for row in stored_rows(shop_data, "documents")
    }
    assert {
        row.doc_id: (row.token_ids, row.round_trips) for row in encoded_df.collect()
    } == expected
