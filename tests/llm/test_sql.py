"""The corpus queries beside their SQL. The odd tables are made up for the tests."""

import random
from math import inf, nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tillroll.llm import queries, sql

SQL_EQUIVALENTS = {
    "near duplicates": (
        queries.near_duplicate_components,
        sql.NEAR_DUPLICATE_COMPONENTS,
    ),
    "inner products": (queries.highest_inner_products, sql.HIGHEST_INNER_PRODUCTS),
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    words = random_text(random.Random(24), 140).split()
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in (14, 0, 7, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *overlapping_texts,
        "Two\tWORDS",
        "two words",
        "É",
        "é",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        corpus_dir / "documents.parquet",
    )

    vectors = [
        [1.0, -0.5],
        None,
        [nan, 1.0],
        [inf, 0.0],
        [None, 1.0],
        [],
        [0.25],
        [-0.0001, 0.0],
        [0.0, 0.0],
    ] * 4
    embeddings = {
        "vec_id": range(0, 50 * len(vectors), 50),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("data", ["shop_data", "odd_corpus"])
@pytest.mark.parametrize("name", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(spark, request, name, data):
    (query, statement), corpus_dir = SQL_EQUIVALENTS[name], request.getfixturevalue(
        data
    )
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.register(
                table, pq.read_table(Path(corpus_dir, f"{table}.parquet"))
            )
        assert_same_table(
            query(spark, corpus_dir), pa.table(connection.sql(statement).arrow())
        )
