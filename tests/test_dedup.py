import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tests.odd_data import generate_edge_case_events
from tests.rows import (
    collect_row_counts,
    event,
    events,
    events_at,
    collect_second_offsets,
)
from tillroll.frames import create_local_df
from tillroll.operators.dedup import DedupRule, clean_events, deduplicate
from tillroll.quality.duplicate_audit import audit_duplicates
from tillroll.schemas import EVENT_SCHEMA

# Case name -> (input times, times expected after deduplication) for otherwise identical events.
CASES = {
    "exact copy": ([0, 0], [0]),
    "exactly one second": ([0, 1], [0]),
    "a microsecond more": ([0, 1.000001], [0, 1.000001]),
    "almost two seconds": ([0, 1.9], [0, 1.9]),
    "chain": ([0, 1, 2, 3], [0]),
    "two bursts": ([0, 0.5, 5, 5.5], [0, 5]),
    "across midnight": ([-1, 0, 0], [-1]),
    "one null time": ([0, None], [0]),
    "two null times": ([0, None, None], [0, None]),
    "only null times": ([None, None, None], [None, None, None]),
}


def test_deduplicate_keeps_expected_timestamps(spark, at_any_size):
    rows = [
        event(seconds, kind=case)
        for case, (input_times, _) in CASES.items()
        for seconds in reversed(input_times)
    ]
    expected = [
        event(seconds, kind=case)
        for case, (_, expected_times) in CASES.items()
        for seconds in expected_times
    ]
    assert collect_row_counts(deduplicate(events(spark, rows))) == collect_row_counts(
        events(spark, expected)
    )


def test_events_differing_in_any_key_column_are_not_duplicates(spark):
    overrides = [
        {},
        {"kind": "View"},
        {"product": 2},
        {"price": "9.98"},
        {"user": None},
        {"session": ""},
    ]
    assert deduplicate(
        events(spark, (event(0, **override) for override in overrides))
    ).count() == len(overrides)


def test_key_comparison_is_null_safe(spark):
    events_df = events(
        spark, (event(seconds, None, None, None, None, None) for seconds in (0, 1))
    )
    assert collect_second_offsets(deduplicate(events_df)) == [0]


def test_clean_events_matches_brute_force(spark, at_any_size):
    rows = generate_edge_case_events(random.Random(7), chains=500)
    times_by_key = defaultdict(set)
    for time, *key in rows:
        if time:
            times_by_key[tuple(key)].add(time)
    expected = [
        (time, *key)
        for key, timestamps in times_by_key.items()
        for time in timestamps
        if not any(time - timedelta(seconds=1) <= other < time for other in timestamps)
    ]
    cleaned_df = clean_events(events(spark, rows))
    assert collect_row_counts(cleaned_df) == collect_row_counts(events(spark, expected))
    assert deduplicate(cleaned_df).count() == len(expected)


def test_extra_columns_are_preserved_and_break_ties(spark, at_any_size):
    rows = [
        (*event(seconds), note)
        for seconds, note in [
            (0, None),
            (0, "b"),
            (0, "b"),
            (0, "c"),
            (1, "a"),
            (9, None),
        ]
    ]
    deduplicated_df = deduplicate(
        create_local_df(spark, rows, f"{EVENT_SCHEMA}, note string")
    )
    assert collect_row_counts(deduplicated_df.select("note")) == Counter(
        [("b",), (None,)]
    )


def test_keys_time_column_and_tolerance_are_configurable(spark):
    events_df = events(
        spark, [event(0, product=1), event(50, product=2), event(111, product=3)]
    )
    rule = DedupRule(keys=("user_id",), time="seen", tolerance=timedelta(minutes=1))
    assert collect_second_offsets(
        deduplicate(events_df.withColumnRenamed("event_time", "seen"), rule), "seen"
    ) == [0, 111]


@pytest.mark.parametrize(
    "settings", [{"keys": ()}, {"tolerance": timedelta(seconds=-1)}]
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        DedupRule(**settings)


@pytest.mark.parametrize(
    ("times", "exact_groups", "near_pairs"),
    [
        ([], 0, 0),
        ([0, 2, None], 0, 0),
        ([0, 0, 0, 1], 1, 3),
        ([0, None, None], 1, 0),
        (range(9), 0, 8),
    ],
)
def test_audit_counts_violations_and_reports_up_to_five_examples_per_type(
    spark, times, exact_groups, near_pairs
):
    audit = audit_duplicates(events_at(spark, *times).withColumn("brand", lit("acme")))
    assert (audit.row_count, audit.exact_groups, audit.near_pairs) == (
        len(times),
        exact_groups,
        near_pairs,
    )
    assert audit.passed == (exact_groups + near_pairs == 0)
    assert len(audit.examples) == exact_groups + min(near_pairs, 5)
    assert all('"event_type":"view"' in example for example in audit.examples)


def test_audit_does_not_report_hash_collisions_as_duplicates(spark):
    # Spark's hash skips nulls, so these two keys collide.
    audit = audit_duplicates(
        events(spark, [event(0, product=5, user=None), event(0, product=None, user=5)])
    )
    assert audit.passed
