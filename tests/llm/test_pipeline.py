"""The junk and the token here are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tillroll.frames import create_local_df
from tillroll.llm.pieces.tokenizer import PieceTokenizer
from tillroll.llm.secrets.scan import MASK
from tillroll.llm.tables import read_table
from tillroll.scratch import materialize

TOKEN = "9c41e07ab35d86f2c1907be4a8d3f56027cb91e4"


def write_corpus(spark, corpus_dir, rows: list[tuple], high_quality_ids: range) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    with_conflicting_columns(docs).write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = create_local_df(
        spark,
        [(doc_id, 1) for doc_id in high_quality_ids],
        "doc_id bigint, quality int",
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    valid_rows = [
        (doc_id, random_text(rng, 150), ("a", "b", None)[doc_id % 3])
        for doc_id in range(60)
    ]
    valid_rows += [
        (60, f'{random_text(rng, 80)} token = "{TOKEN}" {random_text(rng, 80)}', "a"),
        (None, random_text(rng, 20_000), "b"),
    ]
    duplicate_rows = [
        valid_rows[0],
        (70, valid_rows[1][1], "a"),
        (71, f"{valid_rows[2][1]} more", "b"),
    ]
    junk_rows = [
        (80, "BUY!! NOW!! " * 60, "a"),
        (81, "spam " * 200, "b"),
        (82, None, None),
        (83, "", "a"),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, valid_rows + duplicate_rows + junk_rows, range(30)
    )

    input_df = docs = read_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        assert_input_columns_preserved(docs)
        stage_outputs[name] = docs.collect()

    def count_documents(stage_name: str) -> Counter:
        return Counter((row.doc_id, row.text) for row in stage_outputs[stage_name])

    assert count_documents("quality") == Counter(
        row[:2] for row in valid_rows + duplicate_rows
    )
    assert count_documents("near_duplicates") == Counter(row[:2] for row in valid_rows)
    assert count_documents("secrets") == Counter(
        (doc_id, text.replace(TOKEN, MASK)) for doc_id, text, _ in valid_rows
    )
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in stage_outputs[stage])
        for stage in ("secrets", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2) and all(
        row.n_chars == len(row.text) for row in stage_outputs["mixing"]
    )
    processor = SentencePieceProcessor(model_proto=PieceTokenizer.load(spark).model)
    assert Counter(
        (row.doc_id, processor.decode(row.token_ids))
        for row in stage_outputs["encoding"]
    ) == count_documents("mixing")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], range(0)))
        .select("token_ids")
        .collect()
        == []
    )
