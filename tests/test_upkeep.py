"""Test compaction, user erasure, schema evolution, audits, exports and rollback. Edge-case values are synthetic."""

import csv
from collections import Counter
from dataclasses import astuple
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    SECONDS_PER_DAY,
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
from tillroll.errors import MissingTableError, RowCountError
from tillroll.frames import create_local_df
from tillroll.functions.times import utc_day
from tillroll.plans.compaction import compact_table
from tillroll.plans.customers import enrich_table
from tillroll.plans.erasure import erase_users
from tillroll.plans.evolution import append_folder, read_with_extras_as_arrays
from tillroll.plans.incremental import CleanEventTable
from tillroll.plans.load_audit import audit_folder
from tillroll.sinks.csv_export import export_csv, read_export, read_manifest


def run_with_injected_crashes(job, step: int = 1) -> None:
    next(
        crash_point
        for crash_point in count(0, step)
        if not crash_before_change(crash_point, job)
    )


def test_compaction_preserves_rows_batch_names_and_already_compact_partitions(
    spark, warehouse
):
    def make_events_with_day(*seconds):
        return (
            events_at(spark, *seconds)
            .withColumn("day", utc_day("event_time"))
            .coalesce(1)
        )

    batches = {
        "large": [0] * 25 + [SECONDS_PER_DAY],
        **{f"small {n}": [n, None, 2 * SECONDS_PER_DAY] for n in range(3)},
    }
    warehouse.ensure("t", make_events_with_day(), "day")
    for name, seconds in batches.items():
        run_with_injected_crashes(
            lambda: warehouse.append_batch("t", make_events_with_day(*seconds), name),
            step=3,
        )
    rows_before = collect_row_counts(warehouse.read("t"))
    already_compact_files = [
        file for file in warehouse.read("t").inputFiles() if "11-02" in file
    ]
    assert rows_before.total() == 35

    assert crash_before_change(0, lambda: compact_table(warehouse, "t", 10))
    report = compact_table(warehouse, "t", 10).orderBy("day").collect()
    assert [row[1:] for row in report] == [
        (3, 3, 1, 3),
        (28, 4, 3, 10),
        (1, 1, 1, 1),
        (3, 3, 1, 3),
    ]
    compacted_files = set(warehouse.read("t").inputFiles())
    compact_table(warehouse, "t", 10)
    assert not warehouse.append_batch("t", make_events_with_day(0), "small 2")
    assert (
        set(already_compact_files)
        < compacted_files
        == set(warehouse.read("t").inputFiles())
    )
    assert (collect_row_counts(warehouse.read("t")), warehouse.tables()) == (
        rows_before,
        ["t"],
    )


def test_rollback_and_rebuild_do_not_restore_erased_user(spark, warehouse):
    warehouse.replace(
        "nov", events(spark, (event(0, user=user) for user in (1, 1, 2, None)))
    )
    warehouse.replace("items", items(spark, (1, 10, "a", "x")))
    (table := CleanEventTable(warehouse, "clean")).build(["nov"])
    enrich_table(warehouse, "clean")
    table.merge(events(spark, [event(9, user=1)]), defer=True)
    users_df = create_local_df(spark, [(1,), (1,), (7,), (None,)], "user_id bigint")

    assert crash_before_change(
        1, lambda: erase_users(warehouse, ["nov", "clean"], users_df)
    )
    receipts = erase_users(warehouse, ["nov", "clean"], users_df)
    assert {
        r.table: (r.rows_erased, r.rows_after, r.users_erased) for r in receipts
    } == {
        "nov": (0, 2, 0),
        "clean": (2, 2, 1),
        "clean_old": (1, 2, 1),
        "clean_arrivals": (1, 0, 1),
    }
    assert warehouse.tables() == [
        "clean",
        "clean_arrivals",
        "clean_old",
        "items",
        "nov",
    ]
    for restore in (lambda: warehouse.roll_back("clean"), lambda: table.build(["nov"])):
        restore()
        assert collect_row_counts(table.read().select("user_id")) == Counter(
            [(2,), (None,)]
        )


def test_erasure_receipts_aggregate_remaining_rows_per_table(
    spark, warehouse, at_any_size
):
    tables = {
        "mixed": [
            event(0),
            event(0),
            event(None, user=None),
            event(None, user=None),
            event(0, price=None, user=2),
        ],
        "emptied": [event(0), event(None, user=7)],
        "untouched": [event(0, user=2)],
        "empty": [],
    }
    files_before = {
        name: warehouse.replace(name, events(spark, rows)).inputFiles()
        for name, rows in tables.items()
    }
    users_df = create_local_df(spark, [(1,), (1,), (7,), (None,)], "user_id bigint")
    receipts = erase_users(
        warehouse,
        list(tables),
        users_df,
        totals={"price": F.sum, "category_id": F.count},
    )
    assert list(map(astuple, receipts)) == [
        ("mixed", 5, 2, 3, 1, {"price": Decimal("19.98")}),
        ("emptied", 2, 2, 0, 2, {"price": None}),
        ("untouched", 1, 0, 1, 0, {"price": Decimal("9.99")}),
        ("empty", 0, 0, 0, 0, {"price": None}),
    ]
    assert warehouse.read("untouched").inputFiles() == files_before["untouched"]


@pytest.mark.parametrize("written_users", [(2,), (1, 2)])
def test_erasure_is_not_published_if_rows_are_lost_or_target_user_remains(
    spark, warehouse, monkeypatch, written_users
):
    rows_before = collect_row_counts(
        warehouse.replace(
            "t", events(spark, (event(0, user=user) for user in (1, 2, 3)))
        )
    )
    original_insert = warehouse.catalog.insert
    incorrect_df = events(spark, (event(0, user=user) for user in written_users))
    monkeypatch.setattr(
        warehouse.catalog,
        "insert",
        lambda name, _df: original_insert(name, incorrect_df),
    )
    with pytest.raises(RowCountError):
        erase_users(warehouse, ["t"], events_at(spark, 0))
    assert collect_row_counts(
        warehouse.read("t")
    ) == rows_before and warehouse.tables() == ["t"]


def test_erasure_rejects_attached_tables(spark, warehouse, tmp_path):
    events_at(spark, 0).write.parquet(path := str(tmp_path / "data"))
    warehouse.attach("t", path)
    with pytest.raises(ValueError, match="attached"):
        erase_users(warehouse, ["t"], events_at(spark, 0))


def test_schema_evolution_adds_columns_without_rewriting_existing_files(
    warehouse, tmp_path
):
    write_csv(
        tmp_path / "a.csv", "1,ios,second", "broken on purpose", header="user_id,os,os"
    )
    (report,) = append_folder(warehouse, str(tmp_path), "t")
    assert (report.added_columns, report.bad_by_reason) == (("os",), {"shape": 1})
    files_before = set(warehouse.read("t").inputFiles())

    write_csv(tmp_path / "_b.csv", '2,"x,y",NA,007', header="user_id,source_name,os,OS")
    run_with_injected_crashes(
        lambda: append_folder(warehouse, str(tmp_path), "t"), step=2
    )
    result_df = read_with_extras_as_arrays(warehouse, "t").select(
        "source_name", "user_id", "extra_names", "extra_values"
    )
    assert sorted(result_df.collect()) == [
        ("_b", 2, ["OS", "source_name"], ["007", "x,y"]),
        ("a", 1, ["os"], ["ios"]),
    ]
    assert files_before < set(warehouse.read("t").inputFiles())


def test_audit_detects_mismatches_even_when_row_counts_match(
    spark, warehouse, tmp_path
):
    offsets_by_table = {
        "right": [5, 0, 0],
        "partial": [0, 5],
        "altered": [0, 5, 5],
        "doubled": [0, 0, 5] * 2,
        "absent": None,
    }
    for name, seconds in offsets_by_table.items():
        write_csv(
            tmp_path / f"{name}.csv",
            make_csv_line(0),
            make_csv_line(0),
            "",
            make_csv_line(5),
        )
        if seconds:
            warehouse.replace(name, events_at(spark, *seconds))
    (tmp_path / "empty.csv").touch()
    assert {
        row[0]: row[1:] for row in audit_folder(warehouse, str(tmp_path)).collect()
    } == {
        "right": (4, 3, 0, 0, True),
        "partial": (4, 2, 1, 0, False),
        "altered": (4, 3, 1, 1, False),
        "doubled": (4, 6, 0, 3, False),
        "absent": (4, None, 3, 0, False),
        "empty": (None, None, 0, 0, False),
    }


def test_export_round_trips_all_values_and_overwrites_previous_export(spark, tmp_path):
    edge_cases = [
        "",
        None,
        "NA",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        'x\\"',
        "two\nlines",
        "\r",
        "a\r\nb",
        "#é🙂",
        "\x00",
    ]
    events_df = events(
        spark,
        (
            event(s, text, user=2**62 + 1, session=text)
            for s in (-0.000001, 0, None)
            for text in edge_cases
        ),
    )
    export_csv(events_at(spark, 40 * SECONDS_PER_DAY), str(tmp_path))
    report = export_csv(events_df, str(tmp_path))
    assert collect_row_counts(
        read_export(spark, str(tmp_path), events_df.schema)
    ) == collect_row_counts(events_df)

    manifest, exported_records = dict(read_manifest(spark, str(tmp_path)).collect()), []
    for name, record_count in manifest.items():
        with Path(report.folder, name).open(newline="", encoding="utf-8") as file:
            exported_records += (file_records := list(csv.DictReader(file)))
        assert len(file_records) == record_count
    assert Counter(record["event_type"] for record in exported_records) == Counter(
        text or "" for text in edge_cases * 3
    )
    assert {Path(name).parent.name for name in manifest} == {
        "month=2022-10",
        "month=2022-11",
        "month=none",
    }
    assert "2022-10-31 23:59:59.999999+00:00" in {
        record["event_time"] for record in exported_records
    }


def test_retried_rollback_swaps_tables_exactly_once(spark, warehouse):
    for crash_point in count():
        warehouse.replace("t_old", events_at(spark, 1))
        warehouse.replace("t", events_at(spark, 2))
        if crashed := crash_before_change(
            crash_point, lambda: warehouse.roll_back("t")
        ):
            warehouse.roll_back("t")
        assert {
            name: collect_second_offsets(warehouse.read(name))
            for name in warehouse.tables()
        } == {"t": [1], "t_old": [2]}
        if not crashed:
            break
    warehouse.replace("lone_old", events_at(spark, 1))
    with pytest.raises(MissingTableError):
        warehouse.roll_back("lone")
