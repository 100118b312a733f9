import random
from fractions import Fraction
from math import ceil

from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_numbered_documents,
    with_conflicting_columns,
)
from tillroll.frames import create_local_df
from tillroll.llm.pieces.tokenizer import PieceTokenizer
from tillroll.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)


def test_truncated_totals_and_quantiles_match_reference(spark, at_any_size):
    rng = random.Random(4)
    lengths = sorted([7] * 40 + [rng.randint(3, 90) for _ in range(60)])
    histogram = length_histogram(
        create_local_df(spark, zip(lengths), "length int"), col("length")
    )

    retained_by_limit = {
        limit: sum(min(length, limit) for length in lengths) for limit in range(100)
    }
    assert sorted(truncated_totals(histogram, list(retained_by_limit)).collect()) == [
        (
            limit,
            sum(length > limit for length in lengths),
            retained,
            sum(lengths) - retained,
        )
        for limit, retained in retained_by_limit.items()
    ]
    quantiles = [Fraction(step, 200) for step in range(201)]
    assert sorted(length_quantiles(histogram, quantiles).collect()) == [
        (float(quantile), lengths[max(0, ceil(quantile * len(lengths)) - 1)])
        for quantile in quantiles
    ]


def test_counts_all_tokens_in_edge_case_and_duplicate_texts(spark):
    tokenizer = PieceTokenizer.load(spark)
    texts = EDGE_CASE_TEXTS * 2
    expected = [
        len(SentencePieceProcessor(model_proto=tokenizer.model).encode(text or ""))
        for text in texts
    ]
    rows = length_histogram(
        with_conflicting_columns(make_numbered_documents(spark, texts)),
        tokenizer.count(col("text")),
    ).collect()
    assert {row.length: row.documents for row in rows} == {
        length: expected.count(length) for length in expected
    }
    assert {(row.total_documents, row.total_tokens) for row in rows} == {
        (len(texts), sum(expected))
    }


def test_empty_table_has_no_tokens_or_quantiles(spark):
    histogram = length_histogram(make_numbered_documents(spark, []), F.length("text"))
    assert histogram.collect() == [(0, 0, None, 0, 0, 0, 0, 0)]
    assert truncated_totals(histogram, [512]).collect() == [(512, 0, 0, 0)]
    assert length_quantiles(histogram, [0.5]).collect() == []
