import random
from collections import Counter
from itertools import count

import pytest

from tests.meter import measure_job
from tests.odd_data import generate_edge_case_events
from tests.rows import (
    SECONDS_PER_DAY,
    timestamp_at,
    collect_row_counts,
    event,
    events,
    events_at,
    items,
    make_csv_line,
    collect_second_offsets,
    write_csv,
)
from tests.stops import crash_before_change
from tillroll.errors import RefusedFileError
from tillroll.frames import create_local_df
from tillroll.operators.dedup import clean_events
from tillroll.operators.enrich import enrich
from tillroll.plans.customers import enrich_table
from tillroll.plans.incremental import CleanEventTable
from tillroll.plans.item_table import ItemTable
from tillroll.schemas import ITEM_UPDATE_SCHEMA


def build_clean_event_table(warehouse, **sources) -> CleanEventTable:
    for name, source_df in sources.items():
        warehouse.replace(name, source_df)
    table = CleanEventTable(warehouse, "clean")
    table.build(list(sources))
    return table


def changes(table: CleanEventTable) -> dict[str, list[float]]:
    changes_df = table.warehouse.read(table.changes)
    return {
        change_type: collect_second_offsets(
            changes_df.filter(changes_df.change_type == change_type)
        )
        for change_type in ("insert", "delete")
    }


def test_late_events_supersede_later_duplicates_and_deduplicate_against_removed_rows(
    spark, warehouse
):
    table = build_clean_event_table(warehouse, nov=events_at(spark, 0, 100, 101))
    late_df = events_at(spark, -0.5, 100, 102, 200, None)
    table.merge(late_df, list_changes=True)
    assert changes(table) == {"insert": [-0.5, 200], "delete": [0]}

    table.merge(late_df, list_changes=True)
    assert changes(table) == {"insert": [], "delete": []}
    assert collect_second_offsets(table.read()) == [-0.5, 100, 200]


def test_merge_does_not_rewrite_unaffected_partitions(spark, warehouse):
    table = build_clean_event_table(
        warehouse, nov=events_at(spark, 10, 5 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY)
    )
    files_before = set(table.read().inputFiles())
    table.merge(events_at(spark, 5 * SECONDS_PER_DAY + 10))
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_incremental_merges_match_full_rebuild(spark, warehouse, at_any_size):
    rows = generate_edge_case_events(random.Random(5), chains=300)
    table = build_clean_event_table(warehouse, start=events(spark, rows[::3]))
    for offset in (1, 2):
        table.merge(events(spark, rows[offset::3]), defer=True)
    assert collect_row_counts(table.read()) == (
        expected := collect_row_counts(clean_events(events(spark, rows)))
    )
    warehouse.settle("clean")
    assert (
        collect_row_counts(table.read()) == expected
        and "clean__pending" not in warehouse.tables()
    )


def test_merge_into_enriched_table_handles_empty_batches_duplicates_and_null_keys(
    spark, warehouse, at_any_size
):
    def make_null_key_event(seconds: float | None) -> tuple:
        return event(seconds, None, None, None, None, None)

    warehouse.replace(
        "nov", events(spark, [event(0), make_null_key_event(0), make_null_key_event(0)])
    )
    catalog_df = warehouse.replace(
        "items",
        items(spark, (1, 10, "a", "y"), (1, 10, "a", "x"), (None, 20, "b", None)),
    )
    (table := CleanEventTable(warehouse, "clean")).build(["nov"], "items")
    expected = [event(-1), make_null_key_event(-0.5), event(0, product=2)]
    for batch in (
        [],
        [*expected, *expected, make_null_key_event(1), make_null_key_event(None)],
    ):
        table.merge(events(spark, batch), defer=True)
    assert collect_row_counts(table.read()) == collect_row_counts(
        enrich(events(spark, expected), catalog_df)
    )


def test_merge_recovers_from_repeated_crashes(spark, warehouse):
    table = build_clean_event_table(warehouse, nov=events_at(spark, 0, 100))
    for crash_point in count(0, 2):
        if not crash_before_change(
            crash_point, lambda: table.merge(events_at(spark, -0.5, 101, 200))
        ):
            break
    assert collect_second_offsets(table.read()) == [-0.5, 100, 200]


def test_merge_ignores_stale_source_index(spark, warehouse):
    table = build_clean_event_table(warehouse, nov=events_at(spark, 0))
    table.index_sources()
    table.replace_source("nov", events_at(spark, 50))
    table.merge(events_at(spark, 1, 51))
    assert collect_second_offsets(table.read()) == [1, 50]


def test_merge_enriches_late_events_after_table_enrichment(spark, warehouse):
    table = build_clean_event_table(warehouse, nov=events_at(spark, 0, 100))
    warehouse.replace("items", items(spark, (1, 10, "a", "x")))
    enrich_table(warehouse, "clean")
    table.merge(events_at(spark, -1))
    assert (
        collect_second_offsets(table.read().filter("brand = 'x'"))
        == collect_second_offsets(table.read())
        == [-1, 100]
    )


def test_replacing_forty_noncontiguous_days_shuffles_only_affected_partitions(
    spark, warehouse
):
    def make_alternate_day_events(first_day: int, rows_per_day: int):
        return events_at(
            spark,
            *(
                day * SECONDS_PER_DAY + 9 * (n + 1)
                for day in range(first_day, 80, 2)
                for n in range(rows_per_day)
            ),
        )

    table = build_clean_event_table(
        warehouse,
        busy=make_alternate_day_events(0, 500),
        quiet=make_alternate_day_events(1, 1),
    )
    assert (
        measure_job(
            spark,
            lambda: table.replace_source("quiet", make_alternate_day_events(1, 2)),
        ).shuffled_rows
        < 500
    )
    assert table.read().count() == 40 * 502


def test_replace_source_recomputes_adjacent_partitions_despite_crashes(
    spark, warehouse
):
    table = build_clean_event_table(
        warehouse,
        oct=events_at(spark, -3 * SECONDS_PER_DAY, -1),
        nov=events_at(spark, 0, 9 * SECONDS_PER_DAY),
    )
    replacement_df = events_at(spark, 9 * SECONDS_PER_DAY - 1)
    for crash_point in count(1, 3):
        if not crash_before_change(
            crash_point, lambda: table.replace_source("oct", replacement_df)
        ):
            break
    assert collect_second_offsets(table.read()) == [0, 9 * SECONDS_PER_DAY - 1]
    assert collect_second_offsets(warehouse.read("oct")) == [9 * SECONDS_PER_DAY - 1]
    assert warehouse.tables() == ["clean", "nov", "oct"]


def test_replace_source_from_files_reports_malformed_lines_and_rejects_empty_input_by_default(
    spark, warehouse, tmp_path
):
    table = build_clean_event_table(warehouse, nov=events_at(spark, 0))
    path = write_csv(
        tmp_path / "nov.csv",
        make_csv_line(5),
        make_csv_line(9, price="broken on purpose"),
    )
    assert table.replace_source_from_files("nov", [path]) == {"price": 1}
    header_only = write_csv(tmp_path / "header_only.csv")
    for paths in ([], [str(tmp_path / "gone.csv")], [header_only]):
        with pytest.raises(RefusedFileError):
            table.replace_source_from_files("nov", paths)
    assert (
        collect_second_offsets(table.read())
        == collect_second_offsets(warehouse.read("nov"))
        == [5]
    )

    table.replace_source_from_files("nov", [header_only], allow_empty=True)
    assert collect_second_offsets(table.read()) == []


def test_upsert_keeps_latest_update_regardless_of_arrival_order(spark, warehouse):
    def make_updates(*rows):
        return create_local_df(spark, rows, ITEM_UPDATE_SCHEMA)

    table = ItemTable(warehouse, "current")
    table.build(items(spark, (1, 10, "a", "x"), (2, 20, "b", "y"), (3, 30, "c", "z")))
    table.upsert(make_updates((1, None, None, "newest", timestamp_at(9))))
    outcomes_df = table.upsert_with_outcomes(
        make_updates(
            (1, 11, "a", "older", timestamp_at(1)),
            (2, 20, None, "y", timestamp_at(1)),
            (4, None, None, None, timestamp_at(1)),
        )
    )
    assert collect_row_counts(outcomes_df) == Counter(
        [
            (1, None, None, "newest", "unchanged"),
            (2, 20, None, "y", "updated"),
            (3, 30, "c", "z", "unchanged"),
            (4, None, None, None, "inserted"),
        ]
    )
