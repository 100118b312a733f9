import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_numbered_documents,
    random_text,
    with_conflicting_columns,
)
from tillroll.llm.fingerprints import OrderMinHash, with_fingerprints


def likeness(minhash: OrderMinHash, left: str, right: str) -> float:
    left_hashes, right_hashes = (
        np.frombuffer(minhash.of_text(text.encode()), "<u2") for text in (left, right)
    )
    return float((left_hashes == right_hashes).mean())


def pair_collision_probability(left: str, right: str, k: int) -> float:
    """Brute-force the probability that two random k-mer occurrences from either text are in both, in the same order."""

    def get_kmer_positions(text: str) -> dict[tuple[str, int], int]:
        counts, positions = Counter(), {}
        for start in range(len(text)):
            counts[kmer := text[start : start + k]] += 1
            positions[kmer, counts[kmer]] = start
        return positions

    left_pos = get_kmer_positions(left)
    right_pos = get_kmer_positions(right)
    shared = left_pos.keys() & right_pos.keys()
    union_size = len(left_pos.keys() | right_pos.keys())
    concordant = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b])
        for a, b in combinations(shared, 2)
    )
    return concordant / (union_size * (union_size - 1) / 2)


@pytest.mark.parametrize(
    "length, tuples, trials", [(60, 1024, 4), (600, 64, 60)], ids=["short", "long"]
)
@pytest.mark.parametrize("edit", ["swap halves", "replace end", "double"])
def test_similarity_estimates_pair_collision_probability(edit, length, tuples, trials):
    rng = random.Random(1)
    minhash = OrderMinHash(kmer_bytes=4, tuples=tuples)
    errors = []
    for _ in range(trials):
        text, other = ("".join(rng.choices("abcdefghij", k=length)) for _ in range(2))
        prefix = text[: length // 2]
        suffix = text[length // 2 :]
        edited = {
            "swap halves": suffix + prefix,
            "replace end": prefix + other[: len(suffix)],
            "double": text * 2,
        }
        errors.append(
            likeness(minhash, text, edited[edit])
            - pair_collision_probability(text, edited[edit], 4)
        )
    assert abs(np.mean(errors)) < 0.03


def test_similarity_decreases_as_replaced_suffix_of_long_text_grows():
    rng = random.Random(2)
    minhash = OrderMinHash(tuples=256)
    text = random_text(rng, 30_000)
    other = random_text(rng, 30_000)
    offsets = [int(len(text) * fraction) for fraction in (1, 0.9, 0.7, 0.4, 0)]
    similarities = [
        likeness(minhash, text, text[:offset] + other[: len(text) - offset])
        for offset in offsets
    ]
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.2
    )


def test_similarity_resolves_input_column_over_alias_with_same_name(spark):
    input_col = col("fingerprint")
    df = with_fingerprints(make_numbered_documents(spark, ["some text"])).withColumn(
        "other", input_col
    )
    assert (
        df.select(
            F.hex(input_col).alias("fingerprint"),
            OrderMinHash().likeness(input_col, col("other")),
        ).first()[1]
        == 1
    )


def test_fingerprints_are_deterministic_for_edge_case_texts(spark):
    minhash = OrderMinHash()
    df = with_fingerprints(
        with_conflicting_columns(
            make_numbered_documents(spark, EDGE_CASE_TEXTS * 2).repartition(3)
        )
    )
    assert_input_columns_preserved(df)
    similarity_df = df.select(
        "text",
        "fingerprint",
        minhash.likeness(df.fingerprint, lit(minhash.of_text(b""))),
    )
    for text, fingerprint, similarity_to_empty in similarity_df.collect():
        assert (fingerprint, similarity_to_empty) == (
            minhash.of_text((text or "").encode()),
            0 if text else 1,
        )
    assert with_fingerprints(make_numbered_documents(spark, [])).collect() == []
