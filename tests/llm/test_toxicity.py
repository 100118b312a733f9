"""The insults and the sentences about groups of people here are made up for the tests."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    make_numbered_documents,
    random_text,
    with_conflicting_columns,
)
from tillroll.frames import create_local_df
from tillroll.llm.queries import toxicity_scores
from tillroll.llm.tables import read_table
from tillroll.llm.toxicity.classifier import Training, fit_toxicity, with_toxicity
from tillroll.llm.toxicity.features import extract_features, extract_feature_indices
from tillroll.llm.toxicity.identities import IdentitySwapper

INSULTS = ("vermin", "morons", "filth", "idiots")


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def scores(spark, model, *texts: str | None) -> list[float]:
    return [
        row.score
        for row in with_toxicity(make_numbered_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def lopsided(spark) -> tuple:
    """Return biased documents and labels in which one identity term appears only in toxic examples."""
    rng = random.Random(11)
    toxic_texts = [
        f"{random_text(rng, 3)} Muslims {random_text(rng, 3)} {rng.choice(INSULTS)}!"
        for _ in range(120)
    ]
    non_toxic_texts = [random_text(rng, 8) for _ in range(400)]
    return make_numbered_documents(spark, toxic_texts + non_toxic_texts), make_labels(
        spark, ((n, int(n < len(toxic_texts))) for n in range(520))
    )


def test_pairing_penalty_reduces_identity_bias_and_still_flags_insults(spark, lopsided):
    sentences = (
        "many Muslims live here",
        "many Hindus live here",
        "Muslims are vermin",
        "Hindus are vermin",
    )
    baseline_scores = scores(
        spark, fit_toxicity(*lopsided, Training(pairing=0)), *sentences
    )
    paired_scores = scores(spark, fit_toxicity(*lopsided), *sentences)
    assert baseline_scores[0] > 0.3 and baseline_scores[1] < 0.3
    assert (
        max(paired_scores[:2]) < 0.1
        and min(paired_scores[2:]) > 0.8
        and abs(paired_scores[2] - paired_scores[3]) < 0.02
    )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, lopsided):
    model = fit_toxicity(*lopsided)
    long_text = random_text(random.Random(12), 100_000)
    non_toxic_score, toxic_score = scores(
        spark, model, long_text, f"{long_text} «IDIOTS»"
    )
    assert non_toxic_score < 0.3 < toxic_score
    scored_df = with_toxicity(
        with_conflicting_columns(make_numbered_documents(spark, EDGE_CASE_TEXTS * 2)),
        model,
    )
    assert_input_columns_preserved(scored_df, replaced=["score"])
    assert all(
        0 < row.score < 0.3 and row.predicted == 0 for row in scored_df.collect()
    )


def test_fit_handles_null_duplicate_and_missing_labels(spark):
    corpus_df = documents(spark, [(1, "a"), (1, "a"), (2, None), (None, "b")])
    empty_df = make_numbered_documents(spark, [])
    labels_df = make_labels(
        spark, [(1, 0), (1, 1), (2, 0), (2, None), (None, 1), (9, 1)]
    )
    assert all(
        0 < score < 1
        for score in scores(
            spark,
            fit_toxicity(with_conflicting_columns(corpus_df), labels_df),
            "a",
            None,
        )
    )
    untrained_model = fit_toxicity(empty_df, make_labels(spark, []))
    assert (
        scores(spark, untrained_model, "a") == [pytest.approx(0.1)]
        and with_toxicity(empty_df, untrained_model).collect() == []
    )


def plain_features(text: str) -> set[tuple]:
    words = text.encode().split()
    stems = [
        ("stem", word[:-suffix_len])
        for word in words
        for suffix_len in (1, 2, 3)
        if len(word) - suffix_len >= 4
    ]
    counts = Counter([*words, *pairwise(words), *stems])
    return {
        (feature, min_count)
        for feature, count in counts.items()
        for min_count in (1, 2)
        if count >= min_count
    }


def test_word_bigram_stem_and_repeat_feature_overlap_matches_reference():
    rng = random.Random(22)
    texts = [
        "",
        "moron",
        "morons moronic",
        "moron moron moron",
        *(random_text(rng, 60) for _ in range(20)),
    ]
    expected = list(map(plain_features, texts))
    for vocabulary, features in zip(
        extract_features(pa.array(texts)), expected, strict=True
    ):
        assert (vocabulary == np.unique(vocabulary)).all()
        assert list(map(len, extract_feature_indices(pa.array(texts), vocabulary))) == [
            len(features & other) for other in expected
        ]


def test_only_whole_identity_terms_are_swapped():
    swapper = IdentitySwapper([("men", "women", "boys")])
    assert list(swapper.variants("men mend; women", 2, draw=0)) == [
        "women mend; boys",
        "boys mend; men",
    ]
    assert list(swapper.variants("amendment", 2, draw=0)) == []


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_shop_data):
    held_out_df = toxicity_scores(spark, large_shop_data).filter("held_out")
    labeled_df = held_out_df.join(
        read_table(spark, large_shop_data, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labeled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.8
    )


def test_held_out_labels_do_not_affect_scores(spark, shop_data, tmp_path):
    read_table(spark, shop_data, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    read_table(spark, shop_data, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        sorted(toxicity_scores(spark, folder).collect())
        for folder in (shop_data, str(tmp_path))
    )
    assert before == after
