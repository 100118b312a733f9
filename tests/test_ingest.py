"""Loading files into tables. The bad lines here are made up for the tests."""

import pytest

from tests.odd_data import ITEM_HEADER
from tests.rows import (
    make_csv_line,
    collect_second_offsets,
    write_csv,
    write_edge_case_folder,
)
from tests.stops import crash_before_change
from tillroll.plans import ingest
from tillroll.sources.csv_files import stem
from tillroll.sources.csv_parser import ITEM_FILE_SCHEMA


def summarize_load_reports(reports: list[ingest.LoadReport]) -> dict[str, tuple]:
    return {report.table: (report.status, report.table_rows) for report in reports}


def test_reload_overwrites_table_named_after_file(warehouse, tmp_path):
    ingest.load_file(warehouse, write_csv(tmp_path / "oct.csv", make_csv_line(0)))
    report = ingest.load_file(
        warehouse,
        write_csv(tmp_path / "oct.csv", make_csv_line(1), "", make_csv_line(1)),
    )
    assert (report.csv_lines, report.blank_lines, report.table_rows) == (3, 1, 2)
    assert collect_second_offsets(warehouse.read("oct")) == [1, 1]


def test_malformed_or_missing_file_is_rejected_and_existing_table_is_preserved(
    warehouse, tmp_path
):
    ingest.load_file(warehouse, write_csv(tmp_path / "oct.csv", make_csv_line(0)))
    malformed_report = ingest.load_file(
        warehouse,
        write_csv(
            tmp_path / "oct.csv",
            make_csv_line(1),
            make_csv_line(2, price="free"),
            "a,b",
            "c",
        ),
    )
    missing_report = ingest.load_file(
        warehouse, str(tmp_path / "elsewhere" / "oct.csv")
    )
    assert (
        malformed_report.status,
        malformed_report.bad_by_reason,
        missing_report.status,
    ) == ("refused", {"price": 1, "shape": 2}, "refused")
    assert malformed_report.first_bad_line == make_csv_line(2, price="free")
    assert (warehouse.tables(), collect_second_offsets(warehouse.read("oct"))) == (
        ["oct"],
        [0],
    )


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("empty.csv", b""),
        ("latin1.csv", "event_type\ncafé\n".encode("latin-1")),
        ("carriage_returns.csv", b"event_type\rview\rview\r"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_file_unreadable_as_text_is_rejected(warehouse, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    assert [
        report.status for report in ingest.ingest_folder(warehouse, str(tmp_path))
    ] == ["refused"]


def test_valid_files_load_with_edge_case_names_and_headers(warehouse, tmp_path):
    folder, expected_offsets = write_edge_case_folder(tmp_path)
    for load in (ingest.ingest_folder, ingest.ingest_open_schema_folder):
        reports = {stem(report.path): report for report in load(warehouse, folder)}
        assert reports.pop("empty").status == "refused"
        assert {
            name: collect_second_offsets(warehouse.read(report.table))
            for name, report in reports.items()
        } == expected_offsets

    scanned_df = ingest.scan_folder(warehouse, folder)
    assert sorted(row.source_name for row in scanned_df.collect()) == sorted(
        expected_offsets
    )
    assert warehouse.read("quarantine").collect() == [
        (None, f"{folder}/empty.csv", None, "unreadable")
    ]


def test_folder_loads_directly_into_single_table(warehouse, tmp_path):
    assert ingest.scan_folder_into(warehouse, str(tmp_path), "all") == {
        "all": 0,
        "all_quarantine": 0,
    }
    write_csv(tmp_path / "a.csv", make_csv_line(0), "broken", "")
    write_csv(tmp_path / "b.csv", make_csv_line(1))
    assert ingest.scan_folder_into(warehouse, str(tmp_path), "all") == {
        "all": 2,
        "all_quarantine": 1,
    }


def test_missing_and_ignored_columns_are_reported(warehouse, tmp_path):
    header = "event_time,event_type,product_id,user_id,os,user_id"
    report = ingest.load_file(
        warehouse, write_csv(tmp_path / "a.csv", ",view,1,1,ios,2", header=header)
    )
    assert (report.missing_columns, report.ignored_columns) == (
        ("price", "user_session"),
        ("os", "user_id"),
    )


def test_skip_existing_preserves_table_without_opening_file(warehouse, tmp_path):
    path = write_csv(
        tmp_path / "item.csv",
        "1,1000000000000000001,a.b,acme",
        "2,,,",
        header=ITEM_HEADER,
    )
    ingest.load_file(
        warehouse, path, ITEM_FILE_SCHEMA, table="items", skip_existing=True
    )
    report = ingest.load_file(
        warehouse,
        str(tmp_path / "gone.csv"),
        ITEM_FILE_SCHEMA,
        table="items",
        skip_existing=True,
    )
    assert (report.status, report.table_rows, report.csv_lines) == ("skipped", 2, None)
    assert {row.category_id for row in warehouse.read("items").collect()} == {
        10**18 + 1,
        None,
    }


def test_folder_ingest_continues_past_invalid_files_and_rerun_loads_only_missing_tables(
    warehouse, tmp_path
):
    assert ingest.ingest_folder(warehouse, str(tmp_path)) == []
    write_csv(tmp_path / "a.csv", "broken")
    write_csv(tmp_path / "b.csv", make_csv_line(0))
    write_csv(tmp_path / "c.csv")
    initial_reports = ingest.ingest_folder(warehouse, str(tmp_path))
    assert summarize_load_reports(initial_reports) == {
        "a": ("refused", None),
        "b": ("loaded", 1),
        "c": ("loaded", 0),
    }

    for name in "ab":
        write_csv(tmp_path / f"{name}.csv", make_csv_line(0), make_csv_line(5))
    rerun_reports = ingest.ingest_folder(warehouse, str(tmp_path))
    assert summarize_load_reports(rerun_reports) == {
        "a": ("loaded", 2),
        "b": ("skipped", 1),
        "c": ("skipped", 0),
    }


def test_interrupted_load_is_retried_on_rerun(warehouse, tmp_path):
    path = write_csv(tmp_path / "a.csv", make_csv_line(0), make_csv_line(5))
    assert crash_before_change(0, lambda: ingest.load_file(warehouse, path))
    assert not warehouse.exists("a")
    assert summarize_load_reports(ingest.ingest_folder(warehouse, str(tmp_path))) == {
        "a": ("loaded", 2)
    }
    assert warehouse.tables() == ["a"]


def test_infers_narrowest_type_for_undeclared_columns_from_valid_lines(
    warehouse, tmp_path
):
    lines = ["1,1,1,TRUE,1,", "2,-2,0.5,false,x,NA", "bad,x,x,x,x,x"]
    path = write_csv(
        tmp_path / "a.csv", *lines, header="user_id,whole,a.b,flag,mixed,unused"
    )
    report = ingest.load_open_schema_file(warehouse, path)
    assert (report.table_rows, report.bad_by_reason) == (2, {"user_id": 1})
    assert dict(warehouse.read("a").dtypes) == {
        "user_id": "bigint",
        "whole": "bigint",
        "a.b": "double",
        "flag": "boolean",
        "mixed": "string",
        "unused": "string",
    }


def test_scan_quarantines_malformed_lines(warehouse, tmp_path):
    path = write_csv(tmp_path / "a.csv", make_csv_line(0), "broken", "")
    assert [
        row.source_name
        for row in ingest.scan_folder(warehouse, str(tmp_path)).collect()
    ] == ["a"]
    assert [row[1:] for row in warehouse.read("quarantine").collect()] == [
        (path, "broken", "shape")
    ]


def test_multiline_load_reports_line_row_and_malformed_record_counts(
    warehouse, tmp_path
):
    records = ['1,2,a,b,"two\nlines"', 'x,2,a,b,"bad\nid"', '3,2,a,b,"never closed']
    path = write_csv(
        tmp_path / "details.csv", *records, header=f"{ITEM_HEADER},description"
    )
    report = ingest.load_multiline_file(warehouse, path)
    assert (report.csv_lines, report.table_rows, report.bad_by_reason) == (
        5,
        1,
        {"product_id": 1, "shape": 1},
    )
    assert warehouse.read("details_quarantine").count() == 2
