import random
from math import log

import pytest
from pyspark.sql.functions import avg, col, desc, floor, max_by

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    make_numbered_documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tillroll.llm.importance import fit_importance, gumbel_key, score_quality, resample
from tillroll.llm.tables import read_table


def ids(spark, count: int):
    return spark.range(count).toDF("doc_id")


def test_selection_matches_labels_on_held_out_documents(spark, shop_data):
    docs, labels_df = (
        read_table(spark, shop_data, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_importance(docs, labels_df.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] >= 0.99 and selection_rates[0] <= 0.05


def test_selects_long_rare_topic_document_over_short_spam(spark):
    # The spam text is synthetic.
    rng = random.Random(21)
    target_texts = [random_text(rng, 300) for _ in range(200)]
    rare_topic_text = " ".join(
        f"{random_text(rng, 9)} {rng.choice(('quasar', 'pulsar', 'nebula'))}"
        for _ in range(1_000)
    )
    docs = make_numbered_documents(
        spark, [*target_texts, rare_topic_text, *["WIN!!! $$$"] * 100]
    )
    scored_rows = (
        score_quality(docs, fit_importance(docs, ids(spark, 200)))
        .orderBy("doc_id")
        .collect()
    )
    assert scored_rows[200].log_weight < 0
    assert [row.selected for row in scored_rows] == [True] * 201 + [False] * 100


def test_selects_exact_top_k_by_gumbel_key(spark, at_any_size):
    rng = random.Random(6)
    docs = make_numbered_documents(
        spark, [random_text(rng, 5) for _ in range(100)] + ["one text that ties"] * 100
    )
    model = fit_importance(docs, ids(spark, 50))
    for sample_size in (0, 137, 999):
        rows = (
            score_quality(docs, model, sample_size)
            .orderBy(desc("gumbel_key"))
            .collect()
        )
        assert [row.selected for row in rows] == [
            rank < sample_size for rank in range(200)
        ]
    assert {row.doc_id for row in resample(docs, model, 137).collect()} == {
        row.doc_id for row in rows[:137]
    }


def test_gumbel_max_samples_in_proportion_to_weight(spark):
    weighted_df = ids(spark, 40_000).withColumn(
        "log_weight", col("doc_id") % 2 * log(3)
    )
    sampled_df = weighted_df.groupBy(floor(col("doc_id") / 2)).agg(
        max_by("doc_id", gumbel_key()).alias("winner")
    )
    assert sampled_df.agg(avg(col("winner") % 2)).first()[0] == pytest.approx(
        0.75, abs=0.015
    )


def test_resample_drops_blank_texts_and_treats_duplicate_rows_consistently(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")] * 2)
    )
    sampled_df = resample(docs, fit_importance(docs, ids(spark, len(EDGE_CASE_TEXTS))))
    assert sampled_df.columns == docs.columns
    assert_input_columns_preserved(sampled_df)
    assert sorted(row.text for row in sampled_df.collect()) == sorted(
        [*filter(words_of, EDGE_CASE_TEXTS), "no id"] * 2
    )


def test_no_targets_gives_uniform_weights_and_empty_input_gives_empty_output(spark):
    docs = make_numbered_documents(spark, ["some words", "OTHER!! WORDS!!"])
    empty_df = make_numbered_documents(spark, [])
    scored_df = score_quality(docs, fit_importance(docs, ids(spark, 0)))
    assert [(row.log_weight, row.selected) for row in scored_df.collect()] == [
        (0, True)
    ] * 2
    assert resample(empty_df, fit_importance(empty_df, ids(spark, 3))).collect() == []
