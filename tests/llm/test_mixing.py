import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
    words_of,
)
from tillroll.frames import create_local_df
from tillroll.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_epochs,
    compute_source_targets,
)
from tillroll.llm.queries import source_mix


def weights(spark, weight_by_source: dict):
    return create_local_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def test_cyclic_weights_follow_source_code_point_order_with_nulls_last(
    spark, at_any_size
):
    sources = [None, "é", "a", "B", "🙂", "￿", "", "a"]
    weights_df = assign_cyclic_weights(
        documents(spark, [(0, "", source) for source in sources]), (3, 1, 2)
    )
    assert dict(weights_df.collect()) == {
        "": 3,
        "B": 1,
        "a": 2,
        "é": 3,
        "￿": 1,
        "🙂": 2,
        None: 3,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_max_epochs(spark):
    sizes_df = create_local_df(
        spark,
        [("a", 10), ("b", 70), ("c", 100), ("d", 20), ("e", 0)],
        "source string, size bigint",
    )
    weights_df = weights(
        spark, {"a": 1, "b": 1, "c": 1, "d": None, "e": 5, "absent": 9}
    )

    def get_targets(total_share: float) -> dict[str, float]:
        return dict(
            compute_source_targets(sizes_df, weights_df, total_share, max_epochs=2)
            .select("source", "target")
            .collect()
        )

    assert get_targets(1.5) == {"a": 20, "b": 140, "c": 140, "d": 0, "e": 0}
    assert get_targets(9) == {"a": 20, "b": 140, "c": 200, "d": 0, "e": 0}


def test_samples_each_source_in_hash_order_up_to_exact_budget(spark, at_any_size):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 40)) for _ in range(600)),
    ]
    sources = ["hot"] * 4 + ["a", "b", None]
    docs = documents(
        spark,
        [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)],
    )
    mixed_df = mix_sources(
        docs,
        weights(spark, {"hot": 1, "a": 1, "b": 2, None: 9}),
        total_share=1.1,
        max_epochs=2.5,
    )

    rows_by_source = {}
    for row in mixed_df.orderBy(xxhash64(lit(0), "doc_id", "text")).collect():
        assert row["size"] == len(words_of(row.text))
        rows_by_source.setdefault(row.source, []).append(row)
    for source_rows in rows_by_source.values():
        remaining = int(source_rows[0].target + 0.5)
        expected_taken = Counter()
        for row in source_rows * 3:
            expected_taken[row.doc_id] += min(remaining, row["size"])
            remaining -= min(remaining, row["size"])
        assert (
            remaining == 0
            and {row.doc_id: row.taken for row in source_rows} == expected_taken
        )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.1 * sum(len(words_of(t)) for t in texts)
    )


def test_explode_epochs_repeats_documents_and_truncates_last_at_word_boundary(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, " one\ttwo\n\nthree four "), (1, None)])
    )
    epochs_df = explode_epochs(
        mix_sources(docs, weights(spark, {"web": 1}), total_share=2.5)
    )
    assert_input_columns_preserved(epochs_df, replaced=["size"])
    full_text = " one\ttwo\n\nthree four "
    assert sorted(epochs_df.select("epoch", "taken", "text").collect()) == [
        (0, 4, full_text),
        (1, 4, full_text),
        (2, 2, " one\ttwo"),
    ]


def test_meets_exact_budget_when_cutoff_falls_within_duplicate_rows(spark, at_any_size):
    mixed_df = mix_sources(
        documents(spark, [(1, "a b c d")] * 101),
        weights(spark, {"web": 1}),
        total_share=1.5,
    )
    assert Counter(row.taken for row in mixed_df.collect()) == {8: 50, 6: 1, 4: 50}


def test_empty_input_gives_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        explode_epochs(mix_sources(docs, assign_cyclic_weights(docs, [1]))).collect()
        == []
    )


def test_standard_mix_meets_targets_without_python_udfs_or_text_shuffle(
    spark, shop_data
):
    mixed_df = source_mix(spark, shop_data)
    mixed_pdf = mixed_df.toPandas()
    total_words = sum(
        len(words_of(row["text"])) for row in stored_rows(shop_data, "documents")
    )
    by_source = mixed_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (
        abs(by_source.taken - by_source.target) <= 0.5
    ).all() and by_source.target.sum() == pytest.approx(1.5 * total_words)
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "hashpartitioning" not in plan
