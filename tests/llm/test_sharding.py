import random
from collections import Counter, defaultdict

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    make_numbered_documents,
    random_text,
    with_conflicting_columns,
)
from tillroll.llm.sharding.flow import plan_transfers
from tillroll.llm.sharding.reshard import even_capacities, reshard
from tillroll.llm.sharding.store import Shards, write_shards

AMOUNTS = st.dictionaries(st.integers(0, 7), st.integers(0, 30))


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(AMOUNTS, AMOUNTS, st.lists(st.sampled_from("abc"), min_size=8, max_size=8))
@settings(deadline=None, database=None, max_examples=300)
def test_plan_minimizes_cross_shard_and_cross_zone_bytes(sizes, capacities, zones):
    assume(sum(sizes.values()) <= sum(capacities.values()))
    transfers = plan_transfers(sizes, capacities, dict(enumerate(zones)))
    for shard in range(8):
        assert sum(t.size for t in transfers if t.source == shard) == sizes.get(
            shard, 0
        )
        assert sum(t.size for t in transfers if t.target == shard) <= capacities.get(
            shard, 0
        )
    shard_excess = [
        sizes.get(shard, 0) - capacities.get(shard, 0) for shard in range(8)
    ]
    zone_excess = [
        sum(
            excess
            for excess, shard_zone in zip(shard_excess, zones)
            if shard_zone == zone
        )
        for zone in "abc"
    ]
    assert sum(t.size for t in transfers if t.source != t.target) == sum(
        max(0, excess) for excess in shard_excess
    )
    assert sum(t.size for t in transfers if zones[t.source] != zones[t.target]) == sum(
        max(0, excess) for excess in zone_excess
    )


def test_plan_rejects_insufficient_capacity_and_scales_to_thousands_of_shards():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 5}, {0: 2, 1: 2})
    assert (
        len(
            plan_transfers(
                dict.fromkeys(range(3_000), 400), dict.fromkeys(range(4_000), 300)
            )
        )
        == 6_000
    )


@pytest.mark.parametrize("count", [7, 3])
def test_reshard_balances_sizes_and_rewrites_only_affected_files(
    spark, tmp_path, count
):
    rng = random.Random(13)
    texts = [
        text
        for _ in range(900)
        for text in [random_text(rng, rng.randint(4, 30))] * rng.choice([1, 1, 1, 3])
    ]
    old_shards = write_shards(
        make_numbered_documents(spark, texts),
        str(tmp_path / "old [1] 100%"),
        5,
        file_bytes=4_000,
    )
    capacities = even_capacities(old_shards, count)
    result = reshard(old_shards, str(tmp_path / "new"), capacities)

    before, after = (
        {row.doc_id: row for row in shards.read().collect()}
        for shards in (old_shards, result.shards)
    )
    assert {doc_id: row.text for doc_id, row in after.items()} == dict(enumerate(texts))
    assert_contiguous_slots(list(after.values()))
    assert len({(row.text, row.shard) for row in after.values()}) == len(set(texts))
    max_group_bytes = max(file.largest_group for file in old_shards.files)
    assert all(
        abs(size - capacities[shard]) <= max_group_bytes
        for shard, size in result.shards.sizes().items()
    )

    moved_bytes = sum(
        row["size"]
        for doc_id, row in after.items()
        if row.shard != before[doc_id].shard
    )
    min_moved_bytes = sum(
        max(0, size - capacities.get(shard, 0))
        for shard, size in old_shards.sizes().items()
    )
    assert abs(moved_bytes - min_moved_bytes) <= max_group_bytes * len(result.transfers)
    assert set(old_shards.files) & set(result.shards.files) == set(
        old_shards.files
    ) - set(result.replaced)
    assert sum(file.size for file in result.replaced) <= min_moved_bytes + 5 * max(
        file.size for file in old_shards.files
    )
    assert Shards.open(spark, str(tmp_path / "new")).read().count() == len(texts)


def test_reshard_distributes_hot_key_and_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *((doc_id, "one text") for doc_id in range(900)),
        *enumerate(EDGE_CASE_TEXTS[:6]),
        *[(None, None)] * 300,
    ]
    old_shards = write_shards(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path / "old"),
        2,
        file_bytes=1_000,
    )
    assert max(file.size for file in old_shards.files) < 1_500
    new_shards = reshard(
        old_shards, str(tmp_path / "new"), even_capacities(old_shards, 4)
    ).shards
    assert_input_columns_preserved(new_shards.read(), replaced=["size"])
    assert_contiguous_slots(result_rows := new_shards.read().collect())
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    assert (
        len(new_shards.sizes()) == 4
        and max(new_shards.sizes().values()) - min(new_shards.sizes().values()) <= 30
    )


def test_reshard_is_noop_for_shards_within_capacity_and_empty_input(spark, tmp_path):
    for name, texts in (("some", ["a", "b"]), ("none", [])):
        old_shards = write_shards(
            make_numbered_documents(spark, texts), str(tmp_path / name), 2
        )
        result = reshard(
            old_shards, str(tmp_path / f"{name} again"), {0: 99, 1: 99, 2: 99}
        )
        assert (
            result.shards.files,
            result.transfers,
            result.shards.read().count(),
        ) == (old_shards.files, [], len(texts))
