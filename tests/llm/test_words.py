import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tillroll.llm.words import ASCII_LOWERCASE_TABLE, Words, ngrams, text_slices

TEXTS = st.lists(st.text("abAB É\t\n\x00\x1f ", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_iff_words_are_equal_regardless_of_position(texts):
    expected = [
        (text_index, word.encode().lower())
        for text_index, text in enumerate(texts)
        for word in words_of(text)
    ]
    hashes, text_indices = Words(
        [text.encode() for text in texts], ASCII_LOWERCASE_TABLE
    ).hashes()
    assert text_indices.tolist() == [text_index for text_index, _ in expected]
    assert hashes.tolist() == [
        Words([word], ASCII_LOWERCASE_TABLE).hashes().values[0] for _, word in expected
    ]
    assert len(set(hashes)) == len({word for _, word in expected})


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_no_ngram_spans_two_texts(texts, length):
    text_indices = ngrams(
        Words([text.encode() for text in texts], ASCII_LOWERCASE_TABLE).hashes(), length
    ).texts
    assert text_indices.tolist() == [
        text_index
        for text_index, text in enumerate(texts)
        for _ in words_of(text)[length - 1 :]
    ]


def test_text_slices_do_not_split_texts():
    assert list(text_slices(pa.array(["ab", None, "cdefg", "h"]), 3)) == [
        [b"ab", b"", b"cdefg"],
        [b"h"],
    ]
