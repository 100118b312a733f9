from datetime import timedelta
from itertools import count
from unittest.mock import patch

import pytest

from tests.meter import measure_job
from tests.odd_data import ITEM_HEADER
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
from tests.stops import SimulatedCrash, crash_before_change
from tillroll.errors import MissingTableError, RefusedFileError, RowCountError
from tillroll.operators.dedup import DedupRule
from tillroll.plans import customers

MONTHS = ["oct", "nov"]


@pytest.fixture
def shop(spark, warehouse):
    """Return a warehouse with two monthly tables and a duplicate chain spanning the month boundary."""
    warehouse.replace("oct", events_at(spark, -9, -1, -1))
    warehouse.replace(
        "nov",
        (november_df := events_at(spark, 0, 1, 7)).select(*sorted(november_df.columns)),
    )
    warehouse.replace("items", items(spark, (1, 10, "a", "x"), (1, 10, "a", "y")))
    return warehouse


def test_merge_dedup_and_enrich_report_row_counts(shop):
    merge = customers.merge_tables(shop, MONTHS)
    assert (merge.source_rows, merge.total_rows, merge.stored_rows) == (
        {"oct": 3, "nov": 3},
        6,
        6,
    )

    dedup = customers.deduplicate_table(shop)
    assert (
        dedup.rows_before,
        dedup.rows_after,
        dedup.rows_removed,
        dedup.audit.passed,
    ) == (6, 3, 3, True)

    enrich = customers.enrich_table(shop)
    assert (enrich.item_rows, enrich.unique_item_rows, enrich.audit.match_percent) == (
        2,
        1,
        100,
    )
    assert shop.tables() == ["customers", "customers_old", "items", "nov", "oct"]
    assert [
        len(shop.read(name).columns) for name in ("customers_old", "customers")
    ] == [6, 9]
    assert collect_second_offsets(shop.read("customers")) == [-9, -1, 7]
    assert shop.read("items").count() == 2


def test_staged_build_reruns_enrichment_after_rollback(shop):
    customers.build_in_stages(shop, MONTHS)
    shop.roll_back("customers")
    assert [
        len(shop.read(name).columns) for name in ("customers", "customers_old")
    ] == [6, 9]
    assert [type(report) for report in customers.build_in_stages(shop, MONTHS)] == [
        customers.EnrichReport
    ]


def test_single_pass_build_reports_every_stage(shop, at_any_size):
    report = customers.build_customers(shop, MONTHS)
    assert (report.merged_rows, report.deduplicated_rows, report.enriched_rows) == (
        6,
        3,
        3,
    )
    assert report.duplicates.passed and report.enrichment.passed
    assert collect_second_offsets(shop.read("customers").filter("brand = 'x'")) == [
        -9,
        -1,
        7,
    ]


@pytest.mark.parametrize(
    "job",
    [
        lambda shop: customers.merge_tables(shop, ["oct", "dec"]),
        lambda shop: customers.deduplicate_table(shop),
        lambda shop: customers.enrich_table(shop, "oct", items="products"),
        lambda shop: customers.build_customers(shop, MONTHS, items="products"),
        lambda shop: customers.build_in_stages(shop, MONTHS, items="products"),
    ],
)
def test_missing_table_fails_before_any_write(shop, job):
    with pytest.raises(MissingTableError):
        job(shop)
    assert shop.tables() == ["items", "nov", "oct"]


@pytest.mark.parametrize(
    "job",
    [customers.enrich_table, lambda shop: customers.build_customers(shop, MONTHS)],
)
def test_join_fan_out_blocks_publish(shop, monkeypatch, job):
    customers.merge_tables(shop, MONTHS)
    rows_before = collect_row_counts(shop.read("customers"))
    monkeypatch.setattr(
        "tillroll.operators.enrich.unique_items", lambda catalog: catalog
    )
    with pytest.raises(RowCountError):
        job(shop)
    assert collect_row_counts(shop.read("customers")) == rows_before
    assert shop.tables() == ["customers", "items", "nov", "oct"]


def test_staged_build_runs_each_stage_once_despite_repeated_crashes(shop):
    # Each attempt crashes one change later than the previous attempt.
    crash_count = next(
        n
        for n in count()
        if not crash_before_change(n, lambda: customers.build_in_stages(shop, MONTHS))
    )
    assert crash_count > 3
    assert list(shop.notes("customers")[customers.STAGE_INPUTS]) == [
        "merged",
        "deduplicated",
        "enriched",
    ]
    assert (
        collect_second_offsets(shop.read("customers"))
        == collect_second_offsets(shop.read("customers_old"))
        == [-9, -1, 7]
    )
    assert len(shop.read("customers_old").columns) == 6
    assert shop.tables() == ["customers", "customers_old", "items", "nov", "oct"]
    assert customers.build_in_stages(shop, MONTHS) == []


def fail_deduplication_during_audit(
    shop, error_type: type[BaseException] = SimulatedCrash
) -> None:
    with patch.object(
        customers, "audit_duplicates", side_effect=error_type
    ), pytest.raises(error_type):
        customers.deduplicate_table(shop)


@pytest.mark.parametrize("times", [(), (0, 0, 1, 5, None, None, None)])
def test_restart_audits_and_publishes_staged_rows_without_rewriting(
    spark, warehouse, at_any_size, times
):
    events_df = events(
        spark,
        (
            row
            for time in times
            for row in (event(time), event(time, None, None, None, None, None))
        ),
    )
    for name in ("customers", "uninterrupted"):
        warehouse.replace(name, events_df)
    fail_deduplication_during_audit(warehouse)
    assert collect_row_counts(warehouse.read("customers")) == collect_row_counts(
        events_df
    )

    with patch.object(
        customers, "deduplicate", side_effect=AssertionError("deduplicated twice")
    ):
        report = customers.deduplicate_table(warehouse)
    assert report == customers.deduplicate_table(warehouse, "uninterrupted")
    assert collect_row_counts(warehouse.read("customers")) == collect_row_counts(
        warehouse.read("uninterrupted")
    )
    assert warehouse.notes("customers") == warehouse.notes("uninterrupted")
    assert warehouse.tables() == ["customers", "uninterrupted"]


def test_staged_build_reuses_or_drops_staged_dedup_output(shop):
    customers.merge_tables(shop, MONTHS)
    for enriched_rows in (3, 0):
        fail_deduplication_during_audit(shop)
        assert (
            measure_job(
                shop.spark, lambda: customers.build_in_stages(shop, MONTHS)
            ).written_rows
            == enriched_rows
        )
        assert (
            collect_second_offsets(shop.read("customers"))
            == collect_second_offsets(shop.read("customers_old"))
            == [-9, -1, 7]
        )
        assert shop.tables() == ["customers", "customers_old", "items", "nov", "oct"]


def test_rows_staged_from_different_version_or_rule_are_not_published(spark, shop):
    customers.merge_tables(shop, MONTHS)
    fail_deduplication_during_audit(shop)
    shop.catalog.insert("customers", events_at(spark, 50))
    customers.deduplicate_table(shop)
    assert collect_second_offsets(shop.read("customers")) == [-9, -1, 7, 50]

    fail_deduplication_during_audit(shop)
    customers.deduplicate_table(shop, rule=DedupRule(tolerance=timedelta(seconds=10)))
    assert collect_second_offsets(shop.read("customers")) == [-9, 50]


def test_staged_rows_are_not_reused_after_partial_write_or_audit_error(spark, shop):
    customers.merge_tables(shop, MONTHS)
    assert crash_before_change(0, lambda: customers.deduplicate_table(shop))
    shop.catalog.insert("customers__staged", events_at(spark, -9), overwrite=True)
    customers.deduplicate_table(shop)
    assert collect_second_offsets(shop.read("customers")) == [-9, -1, 7]

    fail_deduplication_during_audit(shop)
    fail_deduplication_during_audit(shop, OSError)
    assert "customers__staged" not in shop.tables()


def test_build_from_files_requires_all_files_to_be_valid(warehouse, tmp_path):
    folder = tmp_path / "events"
    write_csv(folder / "oct.csv", make_csv_line(-1))
    write_csv(folder / "nov.csv", make_csv_line(0, price="broken on purpose"))
    item_file = write_csv(tmp_path / "item.csv", "1,10,a,x", header=ITEM_HEADER)
    with pytest.raises(RefusedFileError, match="nov.csv"):
        customers.build_from_files(warehouse, str(folder), item_file)
    assert warehouse.tables() == ["items", "oct"]

    write_csv(folder / "nov.csv", make_csv_line(0, price="9.991"), make_csv_line(5))
    load_reports, _ = customers.build_from_files(warehouse, str(folder), item_file)
    assert [report.status for report in load_reports] == [
        "loaded",
        "skipped",
        "skipped",
    ]
    assert collect_second_offsets(
        warehouse.read("customers").filter("category_id = 10")
    ) == [-1, 5]


def test_month_partitions_can_be_read_independently(spark, warehouse):
    warehouse.replace("mixed", events_at(spark, -1, 0, 29 * SECONDS_PER_DAY, None))
    partitioned_df = customers.write_partitioned_by_month(
        warehouse, ["mixed"], "by_month"
    )
    assert warehouse.partitions("by_month")[:2] == ["2022-10-01", "2022-11-01"]
    assert collect_second_offsets(
        partitioned_df.filter("event_month = '2022-11-01'")
    ) == [0, 29 * SECONDS_PER_DAY]
    assert collect_second_offsets(partitioned_df.filter("event_month IS NULL")) == [
        None
    ]


def test_staged_build_reruns_stages_downstream_of_reloaded_table(spark, shop):
    customers.build_in_stages(shop, MONTHS)
    shop.replace("items", items(spark, (1, 10, "a", "new")))
    assert [type(report) for report in customers.build_in_stages(shop, MONTHS)] == [
        customers.EnrichReport
    ]
    shop.replace("nov", events_at(spark, 50))
    assert len(customers.build_in_stages(shop, MONTHS)) == 3
    assert collect_second_offsets(shop.read("customers").filter("brand = 'new'")) == [
        -9,
        -1,
        50,
    ]


def test_batch_append_stays_idempotent_after_deduplication(spark, warehouse):
    for batch_id, second, is_new in (
        ("b1", 0, True),
        ("b1", 0, False),
        ("b2", 9, True),
        ("b1", 0, False),
    ):
        assert (
            customers.append_events(
                warehouse, "t", events_at(spark, second, second), batch_id
            ).added
            == is_new
        )
        customers.deduplicate_table(warehouse, "t")
    assert collect_second_offsets(warehouse.read("t")) == [0, 9]


def test_table_rewrite_preserves_month_partitions(spark, warehouse):
    warehouse.replace(
        "source", events(spark, [event(-1), event(-1), event(9), event(None, user=2)])
    )
    customers.write_partitioned_by_month(warehouse, ["source"], "t")
    partitions = warehouse.partitions("t")
    customers.deduplicate_table(warehouse, "t")
    assert (warehouse.partitions("t"), collect_second_offsets(warehouse.read("t"))) == (
        partitions,
        [-1, 9, None],
    )
