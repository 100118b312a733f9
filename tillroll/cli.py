"""Command-line interface with one subcommand per job. Reports are printed as JSON, and failures exit with code 1."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillroll.errors import TillrollError
from tillroll.operators.dedup import DedupRule
from tillroll.plans import compaction, customers, erasure, evolution, ingest, load_audit
from tillroll.plans.incremental import CleanEventTable
from tillroll.plans.item_table import DEFAULT_SHARDS, ItemTable
from tillroll.quality.duplicate_audit import audit_duplicates
from tillroll.quality.enrichment import audit_enrichment
from tillroll.quality.files import reconcile_lines
from tillroll.queries.registry import all_queries
from tillroll.schemas import ARRIVAL_SCHEMA, ITEM_UPDATE_SCHEMA
from tillroll.scratch import scratch_scope
from tillroll.session import create_session
from tillroll.sinks.csv_export import export_csv
from tillroll.sinks.database import Database
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.csv_files import read_folder
from tillroll.sources.csv_parser import EVENT_FILE_SCHEMA, ITEM_FILE_SCHEMA
from tillroll.streaming import files, match_rate, runs, tables
from tillroll.streaming.feed import StreamOptions, read_feed

Command = Callable[[Warehouse, Namespace], object]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Command, Sequence[Argument]]] = {}


def _argument(name: str, description: str, **options) -> Argument:
    return name, {"help": description, **options}


def _register_command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


_FILE_ARG = _argument("path", "a CSV file")
_FILES_ARG = _argument("paths", "CSV files", nargs="+")
_FOLDER_ARG = _argument("folder", "a folder of event CSV files")
_PARQUET_ARG = _argument("path", "a Parquet file or folder")
_SOURCES_ARG = _argument("sources", "the event tables", nargs="+")
_TARGET_ARG = _argument("table", "the table to write")
_CUSTOMERS_ARG = _argument(
    "--table", "the table to work on", default=customers.CUSTOMERS
)
_ITEMS_ARG = _argument("--items", "the catalogue table", default=customers.ITEMS)
_TOLERANCE_ARG = _argument(
    "--tolerance", "the longest gap of a repeat, in seconds", type=float, default=1.0
)
_STREAM_ARGS = (
    _argument("folder", "the folder in which new files land"),
    _argument(
        "--checkpoint", "a shared folder for the stream's progress", required=True
    ),
    _argument(
        "--interval",
        "keep running, such as every '5 minutes', instead of stopping when caught up",
    ),
)


def _build_dedup_rule(args: Namespace) -> DedupRule:
    return DedupRule(tolerance=timedelta(seconds=args.tolerance))


def _collect_report(report: DataFrame) -> list[dict]:
    """Collect a small report (one row per file, table or folder) as dicts, sorted by its first column."""
    return [row.asDict() for row in report.orderBy(report.columns[0]).collect()]


def _prepare_stream(
    warehouse: Warehouse, args: Namespace, schema: str = ARRIVAL_SCHEMA
) -> tuple[DataFrame, StreamOptions]:
    return read_feed(warehouse.spark, args.folder, schema), StreamOptions(
        args.checkpoint, args.interval
    )


@_register_command("load-events", _FILE_ARG)
def _load_events(warehouse: Warehouse, args: Namespace):
    """Load one event file into the table named after it, overwriting the table if it exists."""
    return ingest.load_file(warehouse, args.path)


@_register_command("load-folder", _FOLDER_ARG)
def _load_folder(warehouse: Warehouse, args: Namespace):
    """Load each event file in a folder, skipping files whose table already exists."""
    return ingest.ingest_folder(warehouse, args.folder)


@_register_command("scan-folder", _FOLDER_ARG, _TARGET_ARG)
def _scan_folder(warehouse: Warehouse, args: Namespace):
    """Load valid lines from all event files into one table, and invalid lines into <table>_quarantine."""
    return ingest.scan_folder_into(warehouse, args.folder, args.table)


@_register_command("count-lines", _FOLDER_ARG)
def _count_lines(warehouse: Warehouse, args: Namespace):
    """Reconcile each event file's physical line count with its blank, invalid and valid lines, without loading it."""
    raw_files = read_folder(warehouse.spark, args.folder)
    return {
        "files": _collect_report(reconcile_lines(raw_files, EVENT_FILE_SCHEMA)),
        "unreadable": raw_files.unreadable,
    }


@_register_command("load-open-schema", _FOLDER_ARG)
def _load_open_schema(warehouse: Warehouse, args: Namespace):
    """Load valid lines from each event file, including columns not declared in the schema."""
    return ingest.ingest_open_schema_folder(warehouse, args.folder)


@_register_command("load-evolving", _FOLDER_ARG, _TARGET_ARG)
def _load_evolving(warehouse: Warehouse, args: Namespace):
    """Append the event files in a folder to one table, evolving its schema to add undeclared columns."""
    return evolution.append_folder(warehouse, args.folder, args.table)


@_register_command("audit-loads", _FOLDER_ARG)
def _audit_loads(warehouse: Warehouse, args: Namespace):
    """Compare each event file in a folder with its table, without loading it; exit with code 1 on any mismatch."""
    return _collect_report(load_audit.audit_folder(warehouse, args.folder))


@_register_command("load-items", _FILE_ARG, _ITEMS_ARG)
def _load_items(warehouse: Warehouse, args: Namespace):
    """Load the item file, unless its table exists."""
    return ingest.load_file(
        warehouse, args.path, ITEM_FILE_SCHEMA, table=args.items, skip_existing=True
    )


@_register_command("load-item-details", _FILE_ARG)
def _load_item_details(warehouse: Warehouse, args: Namespace):
    """Load an item file with multiline descriptions."""
    return ingest.load_multiline_file(warehouse, args.path)


@_register_command("attach", _argument("table", "the name to give it"), _PARQUET_ARG)
def _attach(warehouse: Warehouse, args: Namespace):
    """Register existing Parquet data as a table, without copying it."""
    warehouse.attach(args.table, args.path)


@_register_command("merge", _SOURCES_ARG, _CUSTOMERS_ARG)
def _merge(warehouse: Warehouse, args: Namespace):
    """Union event tables into one table, keeping duplicates."""
    return customers.merge_tables(warehouse, args.sources, args.table)


@_register_command("deduplicate", _CUSTOMERS_ARG, _TOLERANCE_ARG)
def _deduplicate(warehouse: Warehouse, args: Namespace):
    """Rewrite a table without duplicates, and audit the result."""
    return customers.deduplicate_table(warehouse, args.table, _build_dedup_rule(args))


@_register_command("enrich", _CUSTOMERS_ARG, _ITEMS_ARG)
def _enrich(warehouse: Warehouse, args: Namespace):
    """Enrich a table with category and brand, keep a backup, and audit the result."""
    return customers.enrich_table(warehouse, args.table, args.items)


@_register_command("roll-back", _CUSTOMERS_ARG)
def _roll_back(warehouse: Warehouse, args: Namespace):
    """Swap a table with the backup from its last enrichment."""
    warehouse.roll_back(args.table)


@_register_command("recover", _CUSTOMERS_ARG)
def _recover(warehouse: Warehouse, args: Namespace):
    """Commit or discard an interrupted write to a table, without rerunning the job."""
    warehouse.recover(args.table)


@_register_command("build", _SOURCES_ARG, _CUSTOMERS_ARG, _ITEMS_ARG, _TOLERANCE_ARG)
def _build(warehouse: Warehouse, args: Namespace):
    """Merge, deduplicate and enrich in one pass."""
    return customers.build_customers(
        warehouse, args.sources, args.items, args.table, _build_dedup_rule(args)
    )


@_register_command(
    "build-in-stages", _SOURCES_ARG, _CUSTOMERS_ARG, _ITEMS_ARG, _TOLERANCE_ARG
)
def _build_in_stages(warehouse: Warehouse, args: Namespace):
    """Merge, deduplicate and enrich, resuming from the last published stage."""
    return customers.build_in_stages(
        warehouse, args.sources, args.items, args.table, _build_dedup_rule(args)
    )


@_register_command(
    "build-from-files",
    _FOLDER_ARG,
    _argument("item_file", "the item CSV file"),
    _argument(
        "--only", "take only these files of the folder", nargs="+", metavar="NAME"
    ),
    _CUSTOMERS_ARG,
    _TOLERANCE_ARG,
)
def _build_from_files(warehouse: Warehouse, args: Namespace):
    """Run the full pipeline from raw CSV files to the final table."""
    load_reports, build_report = customers.build_from_files(
        warehouse,
        args.folder,
        args.item_file,
        file_names=args.only,
        table=args.table,
        rule=_build_dedup_rule(args),
    )
    return [*load_reports, build_report]


@_register_command("audit", _CUSTOMERS_ARG, _TOLERANCE_ARG)
def _audit(warehouse: Warehouse, args: Namespace):
    """Run the duplicate and enrichment audits on a table; exit with code 1 on failure."""
    df = warehouse.read(args.table)
    return [audit_duplicates(df, _build_dedup_rule(args)), audit_enrichment(df)]


@_register_command(
    "append",
    _TARGET_ARG,
    _PARQUET_ARG,
    _argument("--batch", "a name under which it is added once", required=True),
)
def _append(warehouse: Warehouse, args: Namespace):
    """Append a batch of events to a table, matching columns by name."""
    return customers.append_events(
        warehouse, args.table, warehouse.spark.read.parquet(args.path), args.batch
    )


@_register_command("partition-by-month", _TARGET_ARG, _SOURCES_ARG)
def _partition_by_month(warehouse: Warehouse, args: Namespace):
    """Write events to a table partitioned by event month."""
    customers.write_partitioned_by_month(warehouse, args.sources, args.table)


@_register_command(
    "compact",
    _CUSTOMERS_ARG,
    _argument("--rows-per-file", "at most", type=int, default=compaction.ROWS_PER_FILE),
)
def _compact(warehouse: Warehouse, args: Namespace):
    """Compact the small files of a partitioned table."""
    return _collect_report(
        compaction.compact_table(warehouse, args.table, args.rows_per_file)
    )


@_register_command(
    "erase-users",
    _argument("users", "Parquet data with a column user_id"),
    _SOURCES_ARG,
)
def _erase_users(warehouse: Warehouse, args: Namespace):
    """Delete the listed users from tables, their backups and other associated copies."""
    return erasure.erase_users(
        warehouse, args.sources, warehouse.spark.read.parquet(args.users)
    )


@_register_command(
    "export-csv", _argument("folder", "where to put the export"), _CUSTOMERS_ARG
)
def _export_csv(warehouse: Warehouse, args: Namespace):
    """Write a table as monthly CSV files with a manifest."""
    return export_csv(warehouse.read(args.table), args.folder)


@_register_command(
    "publish",
    _CUSTOMERS_ARG,
    _argument("--index-on", "a column to index there", metavar="COLUMN"),
)
def _publish(warehouse: Warehouse, args: Namespace):
    """Copy a table to the configured relational database."""
    return Database.configured(warehouse.spark).publish(
        args.table, warehouse.read(args.table), args.index_on
    )


@_register_command(
    "build-incremental",
    _SOURCES_ARG,
    _CUSTOMERS_ARG,
    _argument("--items", "enrich from this catalogue table"),
)
def _build_incremental(warehouse: Warehouse, args: Namespace):
    """Store clean events by day, ready for merge-late, replace-source and stream-customers."""
    CleanEventTable(warehouse, args.table).build(args.sources, args.items)


@_register_command("merge-late", _PARQUET_ARG, _CUSTOMERS_ARG)
def _merge_late(warehouse: Warehouse, args: Namespace):
    """Merge new and late-arriving events into a deduplicated event table, and record the changes."""
    table = CleanEventTable(warehouse, args.table)
    table.merge(warehouse.spark.read.parquet(args.path), list_changes=True)
    return dict(warehouse.read(table.changes).groupBy("change_type").count().collect())


@_register_command(
    "replace-source",
    _argument("source", "the event table to replace"),
    _FILES_ARG,
    _CUSTOMERS_ARG,
    _argument(
        "--allow-empty",
        "empty the source if the files have no good line",
        action="store_true",
    ),
)
def _replace_source(warehouse: Warehouse, args: Namespace):
    """Replace one source with redelivered files, and update the deduplicated event table."""
    table = CleanEventTable(warehouse, args.table)
    return {
        "bad_by_reason": table.replace_source_from_files(
            args.source, args.paths, allow_empty=args.allow_empty
        )
    }


@_register_command("settle", _CUSTOMERS_ARG)
def _apply_pending_changes(warehouse: Warehouse, args: Namespace):
    """Apply pending streaming changes to a table's data files, making them visible to plain SQL."""
    warehouse.settle(args.table)


@_register_command(
    "build-items",
    _TARGET_ARG,
    _ITEMS_ARG,
    _argument("--shards", "parts to store", type=int, default=DEFAULT_SHARDS),
)
def _build_items(warehouse: Warehouse, args: Namespace):
    """Store one row per product, ready for upsert-items and stream-items."""
    ItemTable(warehouse, args.table).build(warehouse.read(args.items), args.shards)


@_register_command("upsert-items", _TARGET_ARG, _PARQUET_ARG)
def _upsert_items(warehouse: Warehouse, args: Namespace):
    """Upsert catalogue updates, keeping the latest update per product."""
    outcomes = ItemTable(warehouse, args.table).upsert_with_outcomes(
        warehouse.spark.read.parquet(args.path)
    )
    return dict(outcomes.groupBy("outcome").count().collect())


@_register_command("stream-files", *_STREAM_ARGS, _TARGET_ARG)
def _stream_files(warehouse: Warehouse, args: Namespace):
    """Load event CSV files as they land."""
    options = StreamOptions(args.checkpoint, args.interval)
    files.start_file_ingest(
        args.folder, options, warehouse, args.table
    ).awaitTermination()


@_register_command("stream-deduplicate", *_STREAM_ARGS, _TARGET_ARG, _TOLERANCE_ARG)
def _stream_deduplicate(warehouse: Warehouse, args: Namespace):
    """Deduplicate events from a Parquet stream."""
    runs.start_deduplication(
        *_prepare_stream(warehouse, args),
        warehouse,
        args.table,
        _build_dedup_rule(args),
    ).awaitTermination()


@_register_command("stream-enrich", *_STREAM_ARGS, _TARGET_ARG, _ITEMS_ARG)
def _stream_enrich(warehouse: Warehouse, args: Namespace):
    """Enrich events from a Parquet stream with category and brand."""
    catalog = warehouse.read(args.items)
    tables.start_enrichment(
        *_prepare_stream(warehouse, args), warehouse, args.table, catalog
    ).awaitTermination()


@_register_command("stream-customers", *_STREAM_ARGS, _CUSTOMERS_ARG)
def _stream_customers(warehouse: Warehouse, args: Namespace):
    """Merge a Parquet stream into a deduplicated event table."""
    tables.start_clean_events(
        *_prepare_stream(warehouse, args), CleanEventTable(warehouse, args.table)
    ).awaitTermination()


@_register_command("stream-match-rate", *_STREAM_ARGS, _TARGET_ARG, _ITEMS_ARG)
def _stream_match_rate(warehouse: Warehouse, args: Namespace):
    """Track the hourly event volume and category match rate of a Parquet stream."""
    catalog = warehouse.read(args.items)
    match_rate.start_hourly_match_rate(
        *_prepare_stream(warehouse, args), warehouse, args.table, catalog
    ).awaitTermination()


@_register_command("stream-visits", *_STREAM_ARGS, _TARGET_ARG)
def _stream_visits(warehouse: Warehouse, args: Namespace):
    """Sessionize events from a Parquet stream into visits per user."""
    runs.start_visits(
        *_prepare_stream(warehouse, args), warehouse, args.table
    ).awaitTermination()


@_register_command("stream-items", *_STREAM_ARGS, _TARGET_ARG)
def _stream_items(warehouse: Warehouse, args: Namespace):
    """Upsert catalogue updates from a Parquet stream."""
    table = ItemTable(warehouse, args.table)
    tables.start_item_upserts(
        *_prepare_stream(warehouse, args, ITEM_UPDATE_SCHEMA), table
    ).awaitTermination()


@_register_command(
    "query",
    _argument(
        "name",
        "one of the queries below",
        choices=sorted(all_queries()),
        metavar="name",
    ),
    _argument("data_dir", "a folder with the shop's Parquet tables"),
    _argument(
        "--save-as", "store the result as this table instead of showing its first rows"
    ),
)
def _query(warehouse: Warehouse, args: Namespace):
    """Run a registered report or job on a dataset."""
    result = all_queries()[args.name](warehouse.spark, args.data_dir)
    if args.save_as:
        return {
            "table": args.save_as,
            "rows": warehouse.replace(args.save_as, result).count(),
        }
    return result.show()


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillroll", description=__doc__)
    parser.add_argument(
        "--database",
        default="shop",
        help="the catalog database of the tables (default: shop)",
    )
    parser.add_argument(
        "--location", help="where to keep its files, if the database is new"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
        subparser.set_defaults(run=handler)

    query_descriptions = (
        f"  {name}\n      {inspect.getdoc(query)}"
        for name, query in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_descriptions])
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    # Tables must persist across runs, which requires a metastore: the cluster's if available, otherwise a local one.
    spark = create_session(
        {"spark.sql.catalogImplementation": "hive", **dict(args.conf)}
    )
    try:
        with scratch_scope():
            result = args.run(Warehouse(spark, args.database, args.location), args)
    except (TillrollError, AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, indent=2, default=_json_default))
    reports = result if isinstance(result, list) else [result]
    return 0 if all(map(_report_passed, reports)) else 1


def _report_passed(report: object) -> bool:
    return (
        report.get("passed", True)
        if isinstance(report, dict)
        else getattr(report, "passed", True)
    )


def _json_default(value: object) -> dict | str:
    return dataclasses.asdict(value) if dataclasses.is_dataclass(value) else str(value)
