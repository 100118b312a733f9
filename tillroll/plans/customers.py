"""Build the ``customers`` table: deduplicated events enriched with product category and brand.

:func:`build_customers` builds it in one pass. :func:`merge_tables`, :func:`deduplicate_table` and
:func:`enrich_table` run the same three stages as separate jobs, which :func:`build_in_stages` chains.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from tillroll.errors import RefusedFileError, RowCountError
from tillroll.frames import union_with_source, union_all
from tillroll.functions.times import utc_month
from tillroll.operators.dedup import ONE_SECOND_RULE, DedupRule, deduplicate
from tillroll.operators.enrich import deduplicate_and_enrich, enrich
from tillroll.operators.skew import NO_HOT_KEYS, find_hot_keys
from tillroll.plans.ingest import LoadReport, load_concurrently, load_file
from tillroll.quality.duplicate_audit import DuplicateAudit, audit_duplicates
from tillroll.quality.enrichment import EnrichmentAudit, audit_enrichment
from tillroll.quality.row_counts import RowCounter, count_table_rows
from tillroll.scratch import scratch_scope
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.csv_files import list_csv_files
from tillroll.sources.csv_parser import EVENT_FILE_SCHEMA, ITEM_FILE_SCHEMA

log = logging.getLogger(__name__)

CUSTOMERS, ITEMS = "customers", "items"
MERGED = "merged"
DEDUPLICATED = "deduplicated"
ENRICHED = "enriched"

# Table metadata key that records each completed stage with the input versions or dedup rule it used.
STAGE_INPUTS = "stage_inputs"

Report = TypeVar("Report")


@dataclass(frozen=True)
class MergeReport:
    source_rows: dict[str, int]
    total_rows: int
    stored_rows: int


@dataclass(frozen=True)
class AppendReport:
    batch: str
    added: bool
    expected_rows: int
    stored_rows: int


@dataclass(frozen=True)
class DedupReport:
    rows_before: int
    rows_after: int
    rows_removed: int
    audit: DuplicateAudit


@dataclass(frozen=True)
class EnrichReport:
    item_rows: int
    unique_item_rows: int
    audit: EnrichmentAudit


@dataclass(frozen=True)
class BuildReport:
    source_rows: dict[str, int]
    merged_rows: int
    deduplicated_rows: int
    enriched_rows: int
    duplicates: DuplicateAudit
    enrichment: EnrichmentAudit


def _log_report(table: str, report: Report) -> Report:
    log.info("%s: %s", table, report)
    return report


def _check_row_count(table: str, expected: int, actual: int) -> None:
    if actual != expected:
        raise RowCountError(
            f"{table} was not published: it should have {expected} rows, but has {actual}"
        )


def _build_stage_notes(
    warehouse: Warehouse, table: str, stage: str, inputs: object
) -> dict:
    return {
        STAGE_INPUTS: {**warehouse.notes(table).get(STAGE_INPUTS, {}), stage: inputs}
    }


def _stage_inputs(
    warehouse: Warehouse, sources: Sequence[str], items: str, rule: DedupRule
) -> dict:
    return {
        MERGED: warehouse.versions(sources),
        DEDUPLICATED: repr(rule),
        ENRICHED: warehouse.versions([items]),
    }


def merge_tables(
    warehouse: Warehouse, sources: Sequence[str], table: str = CUSTOMERS
) -> MergeReport:
    """Overwrite ``table`` with the union of ``sources``, keeping duplicates. Columns are matched by name."""
    source_dfs = warehouse.read_all(sources)
    counts = count_table_rows(source_dfs)
    metadata = {STAGE_INPUTS: {MERGED: warehouse.versions(sources)}}
    with warehouse.replacing(
        table, union_all(source_dfs.values()), notes=metadata
    ) as staged_df:
        report = MergeReport(counts, sum(counts.values()), staged_df.count())
        _check_row_count(table, report.total_rows, report.stored_rows)
    return _log_report(table, report)


def append_events(
    warehouse: Warehouse, table: str, events: DataFrame, batch: str
) -> AppendReport:
    """Append a named batch to ``table`` atomically and idempotently, without rewriting existing rows."""
    warehouse.ensure_batched(table, events)
    counts = count_table_rows({"table": warehouse.read(table), "batch": events})
    added = warehouse.append_batch(table, events, batch)
    expected = counts["table"] + (counts["batch"] if added else 0)
    return _log_report(
        table, AppendReport(batch, added, expected, warehouse.read(table).count())
    )


def write_partitioned_by_month(
    warehouse: Warehouse, sources: Sequence[str], table: str
) -> DataFrame:
    """Overwrite ``table`` with the union of ``sources``, tagged with ``source_table`` and partitioned by month.

    Filters on ``event_month`` can then prune partitions. Rows with a null timestamp get their own partition.
    Each source spans only a few months, so its tasks write to those partitions directly, without a shuffle.
    """
    events = union_with_source(warehouse.read_all(sources)).withColumn(
        "event_month", utc_month("event_time")
    )
    return warehouse.replace(table, events, partition_by="event_month")


def deduplicate_table(
    warehouse: Warehouse, table: str = CUSTOMERS, rule: DedupRule = ONE_SECOND_RULE
) -> DedupReport:
    """Deduplicate ``table``, preserving its schema and layout, and audit the written rows.

    If an interrupted run finished staging its output for the same table and rule, only audit and publish that output.
    """
    progress = warehouse.staged_progress(table)
    if progress.get("rule") == repr(rule):
        rows_before = progress["rows_before"]
        with warehouse.resuming(table) as staged_df:
            hot_keys = (
                find_hot_keys(staged_df, rule.keys)
                if progress["has_hot_keys"]
                else NO_HOT_KEYS
            )
            audit = audit_duplicates(staged_df, rule, hot_keys)
    else:
        warehouse.settle(table)
        events = warehouse.read(table)
        rows_before = events.count()
        hot_keys = find_hot_keys(events, rule.keys)
        metadata = _build_stage_notes(warehouse, table, DEDUPLICATED, repr(rule))
        progress = {
            "rule": repr(rule),
            "rows_before": rows_before,
            "has_hot_keys": bool(hot_keys),
        }
        with warehouse.rewriting(
            table, deduplicate(events, rule, hot_keys, clustered=True), notes=metadata
        ) as staged_df:
            warehouse.mark_written(table, progress)
            audit = audit_duplicates(staged_df, rule, hot_keys)
    return _log_report(
        table,
        DedupReport(rows_before, audit.row_count, rows_before - audit.row_count, audit),
    )


def enrich_table(
    warehouse: Warehouse, table: str = CUSTOMERS, items: str = ITEMS
) -> EnrichReport:
    """Enrich ``table`` with the item columns from ``items``, backing up the previous version as ``<table>_old``.

    The layout is preserved. If the table is maintained incrementally, rows merged in later are also enriched.
    """
    warehouse.settle(table)
    events, items_df = warehouse.read_all([table, items]).values()
    counts = count_table_rows(
        {
            "events": events,
            "items": items_df,
            "products": items_df.select("product_id").distinct(),
        }
    )
    metadata = {
        **_build_stage_notes(warehouse, table, ENRICHED, warehouse.versions([items])),
        "items": items,
    }
    with scratch_scope(), warehouse.rewriting(
        table, enrich(events, items_df), keep_backup=True, notes=metadata
    ) as staged_df:
        audit = audit_enrichment(staged_df)
        _check_row_count(table, counts["events"], audit.event_rows)
    return _log_report(table, EnrichReport(counts["items"], counts["products"], audit))


def build_customers(
    warehouse: Warehouse,
    sources: Sequence[str],
    items: str = ITEMS,
    table: str = CUSTOMERS,
    rule: DedupRule = ONE_SECOND_RULE,
) -> BuildReport:
    """Union, deduplicate and enrich the sources with a single write, then audit the written table."""
    warehouse.require(*sources, items)
    source_dfs = warehouse.read_all(sources)
    counts = count_table_rows(source_dfs)
    merged_df = union_all(source_dfs.values())
    row_counter = RowCounter()
    hot_keys = find_hot_keys(merged_df, rule.keys)
    enriched_df = deduplicate_and_enrich(
        merged_df, warehouse.read(items), rule, hot_keys, watch=row_counter.watch
    )

    metadata = {STAGE_INPUTS: _stage_inputs(warehouse, sources, items, rule)}
    with warehouse.replacing(table, enriched_df, notes=metadata) as staged_df:
        enrichment, deduplicated_count = audit_enrichment(staged_df), row_counter.rows()
        if deduplicated_count != enrichment.event_rows:
            deduplicated_count = deduplicate(merged_df, rule).count()
        _check_row_count(table, deduplicated_count, enrichment.event_rows)

    report = BuildReport(
        source_rows=counts,
        merged_rows=sum(counts.values()),
        deduplicated_rows=deduplicated_count,
        enriched_rows=enrichment.event_rows,
        duplicates=audit_duplicates(warehouse.read(table), rule, hot_keys),
        enrichment=enrichment,
    )
    return _log_report(table, report)


def build_in_stages(
    warehouse: Warehouse,
    sources: Sequence[str],
    items: str = ITEMS,
    table: str = CUSTOMERS,
    rule: DedupRule = ONE_SECOND_RULE,
) -> list[MergeReport | DedupReport | EnrichReport]:
    """Run only the stages that have not completed yet, publishing the table after each one.

    The table metadata records completed stages and their input versions, so an interrupted build loses at most
    one stage. A changed source or rule triggers a full rebuild, and a changed items table reruns enrichment.
    """
    warehouse.require(*sources, items)
    if not warehouse.staged_progress(table):
        warehouse.recover(table)
    stages = {
        MERGED: lambda: merge_tables(warehouse, sources, table),
        DEDUPLICATED: lambda: deduplicate_table(warehouse, table, rule),
        ENRICHED: lambda: enrich_table(warehouse, table, items),
    }
    expected = _stage_inputs(warehouse, sources, items, rule)
    completed = (
        warehouse.notes(table).get(STAGE_INPUTS, {}) if warehouse.exists(table) else {}
    )
    if completed.get(MERGED) != expected[MERGED] or completed.get(DEDUPLICATED) not in (
        None,
        expected[DEDUPLICATED],
    ):
        completed = {}
    reports = [
        run()
        for stage, run in stages.items()
        if completed.get(stage) != expected[stage]
    ]
    warehouse.recover(
        table
    )  # If no stage ran, leftover staged data still needs cleaning up.
    return reports


def build_from_files(
    warehouse: Warehouse,
    event_dir: str,
    item_file: str,
    *,
    file_names: Sequence[str] | None = None,
    table: str = CUSTOMERS,
    rule: DedupRule = ONE_SECOND_RULE,
) -> tuple[list[LoadReport], BuildReport]:
    """Load the event files and the item file, skipping any whose table already exists, then build ``table``.

    ``file_names`` selects files in ``event_dir`` and defaults to all of its CSV files. If a file is
    missing or has an invalid line, the others are still loaded, but ``table`` is not published.
    """
    if file_names is None:
        event_files = list_csv_files(warehouse.spark, event_dir)
    else:
        event_files = [f"{event_dir}/{name}" for name in file_names]
    if not event_files:
        raise RefusedFileError(f"{event_dir} has no CSV files")

    def load(path: str) -> LoadReport:
        schema, target = (
            (ITEM_FILE_SCHEMA, ITEMS)
            if path == item_file
            else (EVENT_FILE_SCHEMA, None)
        )
        return load_file(warehouse, path, schema, table=target, skip_existing=True)

    load_reports = load_concurrently(warehouse, [*event_files, item_file], load)
    if errors := [report.problem for report in load_reports if not report.passed]:
        raise RefusedFileError(f"{table} was not published: {'; '.join(errors)}")
    return load_reports, build_customers(
        warehouse, [report.table for report in load_reports[:-1]], ITEMS, table, rule
    )
