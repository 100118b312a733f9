import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    make_numbered_documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
    words_of,
)
from tests.meter import measure_job
from tillroll.frames import create_local_df
from tillroll.llm.near_duplicates.components import connected_components
from tillroll.llm.near_duplicates.groups import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillroll.llm.near_duplicates.minhash import MinHash
from tillroll.llm.queries import near_duplicate_components


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = (
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    )
    return sorted(
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in find_component_roots(shingle_sets, edges).items()
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("tile_rows", [512, 8])
def test_groups_near_threshold_match_brute_force(spark, tile_rows, as_if_huge):
    rng = random.Random(7)
    base_text = random_text(rng, 200)
    shared_prefix = random_text(rng, 60)
    edit_chain = [random_text(rng, 100)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(120)),
        *(f"{shared_prefix} {random_text(rng, rng.randint(2, 12))}" for _ in range(60)),
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
        *("Two\tWORDS", "two words\n", "words two", "É", "é", "a a a a", "a a a a a"),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_numbered_documents(spark, texts), MinHash(percent=85), tile_rows
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 85
    )


def test_finds_near_duplicate_among_shared_prefixes_with_linear_shuffle(spark):
    rng, shuffle_counts = random.Random(20), []
    shared_prefix = random_text(rng, 100)
    for num_docs in (300, 1_200):
        texts = [
            " ".join([shared_prefix, *(f"own{doc_id}-{i}" for i in range(15))])
            for doc_id in range(num_docs)
        ]
        docs, result_rows = (
            make_numbered_documents(spark, [*texts, f"{texts[7]} more"]),
            [],
        )
        metrics = measure_job(
            spark,
            lambda: result_rows.extend(
                near_duplicate_groups(docs, tile_rows=16).collect()
            ),
        )
        assert [
            (row.doc_id, row.component_id) for row in result_rows if not row.kept
        ] == [(num_docs, 7)]
        shuffle_counts.append(metrics.shuffled_rows)
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:length]).encode() for length in (104, 89, 88)]
    assert MinHash(percent=85).similar_texts(texts, np.array([0])).tolist() == [
        [True, True, False]
    ]


def test_minhash_match_counts_have_binomial_mean_and_variance():
    rng, minhash = np.random.default_rng(8), MinHash()
    hashes = rng.integers(2**63, size=(2_000, 50)).astype(np.uint64)
    match_counts = (
        minhash.minima(list(hashes[:, :45])) == minhash.minima(list(hashes[:, 5:]))
    ).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * minhash.hash_count, rel=0.01)
    assert match_counts.var() == pytest.approx(0.16 * minhash.hash_count, rel=0.15)
    assert match_counts.min() >= minhash.least_agreement()


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = random_text(random.Random(9), 100)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (5, f"{text} more"),
        (5, "other"),
        (None, "lone"),
        (7, None),
        (8, ""),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_input_columns_preserved(deduped_df)
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        [rows[0], *rows[4:]]
    )
    assert drop_near_duplicates(make_numbered_documents(spark, [])).collect() == []


def test_drops_few_duplicates_without_shuffling_corpus(spark):
    rng = random.Random(23)
    texts = [random_text(rng, 30) for _ in range(50)]
    deduped_df = drop_near_duplicates(make_numbered_documents(spark, texts + texts[:5]))
    result_rows = []
    assert (
        measure_job(
            spark, lambda: result_rows.extend(deduped_df.collect())
        ).shuffled_rows
        == 0
    )
    assert sorted(row.doc_id for row in result_rows) == list(range(50))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(10)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((199, leaf) for leaf in range(100, 199)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)),
    ]
    components_df = connected_components(
        create_local_df(spark, [*edges, (5, None)], "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == [
        (node, root)
        for node, root in find_component_roots(range(400), edges).items()
        if node != root
    ]


def test_corpus_groups_match_brute_force(spark, shop_data):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(shop_data, "documents")}
    assert sorted(
        near_duplicate_components(spark, shop_data).collect()
    ) == brute_force_duplicate_groups(texts, 85)
