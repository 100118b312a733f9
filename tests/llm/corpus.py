"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.frames import create_local_df

SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = ("ta", "ri", "mon", "el", "ka", "su", "nor", "bi", "é", "lan", "do", "ver")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00",
    "naïve 東京 🙂 joined",
    "a " * 3_000,
    "z" * 50_000,
]

# Column names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "key",
    "_key",
    "score",
    "label",
    "group",
    "file",
    "values",
    "identity",
    "a.b",
    "_metadata",
)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    return create_local_df(spark, ((*row, "web")[:3] for row in rows), SCHEMA)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_input_columns_preserved(df: DataFrame, replaced: Iterable[str] = ()) -> None:
    first_row = df.first()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        first_row[name] == f"own {name}"
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )


def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
