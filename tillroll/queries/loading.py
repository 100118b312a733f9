"""Queries for loading and validating CSV files in the landing folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, element_at, lit, substr

from tillroll.errors import RefusedFileError
from tillroll.frames import quoted, create_local_df, union_with_source, union_all
from tillroll.functions.measures import MONEY_TYPE
from tillroll.operators.enrich import enrich
from tillroll.plans import evolution, ingest
from tillroll.plans.customers import CUSTOMERS, ITEMS, build_from_files
from tillroll.quality import files
from tillroll.queries.inputs import (
    EVENT_FOLDER,
    ITEM_CSV,
    ITEM_DETAILS_CSV,
    MONTHLY_FILES,
    landing_archive,
)
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.csv_files import CsvText, read_folder, read_text, stem
from tillroll.sources.csv_parser import (
    EVENT_FILE_SCHEMA,
    ITEM_DETAILS_FILE_SCHEMA,
    ITEM_FILE_SCHEMA,
    FileSchema,
    good_rows,
    parse_lines,
)

log = logging.getLogger(__name__)


def _empty_df(spark: SparkSession, schema: FileSchema) -> DataFrame:
    return good_rows(parse_lines(read_text(spark, []), schema))


def _read_loaded_table(
    warehouse: Warehouse, report: ingest.LoadReport, schema: FileSchema
) -> DataFrame:
    return (
        warehouse.read(report.table)
        if report.passed
        else _empty_df(warehouse.spark, schema)
    )


def _event_and_item_text(spark: SparkSession, data_dir: str) -> tuple[CsvText, CsvText]:
    archive = landing_archive(spark, data_dir)
    return archive.text(archive.csv_files(EVENT_FOLDER)), archive.text([ITEM_CSV])


def _with_relative_paths(root: str, report_df: DataFrame) -> DataFrame:
    return report_df.withColumn("file_path", substr("file_path", lit(len(root) + 2)))


def _restore_event_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{landing_archive(spark, data_dir).restore(EVENT_FOLDER)}/{EVENT_FOLDER}"


def load_event_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the October event file into a typed table. The result is empty if the file is rejected."""
    warehouse = Warehouse.scratch(spark)
    path = landing_archive(spark, data_dir).restore_file(
        f"{EVENT_FOLDER}/{MONTHLY_FILES[0]}"
    )
    return _read_loaded_table(
        warehouse, ingest.load_file(warehouse, path), EVENT_FILE_SCHEMA
    )


def load_item_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item file into the typed ``items`` table. The result is empty if the file is rejected."""
    warehouse = Warehouse.scratch(spark)
    path = landing_archive(spark, data_dir).restore_file(ITEM_CSV)
    report = ingest.load_file(
        warehouse, path, ITEM_FILE_SCHEMA, table=ITEMS, skip_existing=True
    )
    return _read_loaded_table(warehouse, report, ITEM_FILE_SCHEMA)


def load_multiline_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the item details file, which has multiline descriptions."""
    warehouse = Warehouse.scratch(spark)
    path = landing_archive(spark, data_dir).restore_file(ITEM_DETAILS_CSV)
    return _read_loaded_table(
        warehouse, ingest.load_multiline_file(warehouse, path), ITEM_DETAILS_FILE_SCHEMA
    )


def ingest_event_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each event file into its own table and report its status, line count, row count and price total."""
    warehouse = Warehouse.scratch(spark)
    reports = ingest.ingest_folder(warehouse, _restore_event_folder(spark, data_dir))
    status_df = create_local_df(
        spark,
        (
            (stem(report.path), report.status, report.csv_lines, report.table_rows)
            for report in reports
        ),
        "table_name string, status string, csv_lines bigint, table_rows bigint",
    )
    loaded_tables = {
        stem(report.path): warehouse.read(report.table)
        for report in reports
        if report.passed
    }
    if not loaded_tables:
        return status_df.withColumn("price_total", lit(None).cast(MONEY_TYPE))
    totals_df = (
        union_with_source(loaded_tables, "table_name")
        .groupBy("table_name")
        .agg(F.sum("price").cast(MONEY_TYPE).alias("price_total"))
    )
    return status_df.join(totals_df, "table_name", "left")


def load_open_schema_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each event file with its own schema and report each column's data type and non-null count."""
    warehouse = Warehouse.scratch(spark)
    archive = landing_archive(spark, data_dir)
    reports = ingest.ingest_open_schema_folder(
        warehouse, f"{archive.restore(EVENT_FOLDER)}/{EVENT_FOLDER}"
    )
    headers = {
        stem(path): header
        for path, header in archive.text(
            archive.csv_files(EVENT_FOLDER)
        ).headers.items()
    }
    loaded_tables = {
        stem(report.path): warehouse.read(report.table) for report in reports
    }
    column_info_df = create_local_df(
        spark,
        (
            (
                name,
                index + 1,
                headers[name][index],
                field.name in EVENT_FILE_SCHEMA,
                field.dataType.simpleString(),
            )
            for name, df in loaded_tables.items()
            for index, field in enumerate(df.schema)
        ),
        "table_name string, ordinal int, column_name string, declared boolean, data_type string",
    )
    if not loaded_tables:
        return column_info_df.withColumn("filled_rows", lit(0).cast("bigint"))
    non_null_counts = {
        name: df.agg(
            array(*(count(quoted(column)) for column in df.columns)).alias("filled")
        )
        for name, df in loaded_tables.items()
    }
    return column_info_df.join(
        union_with_source(non_null_counts, "table_name"), "table_name"
    ).select(
        *column_info_df.columns,
        element_at("filled", col("ordinal")).alias("filled_rows"),
    )


def scan_event_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all event files into typed rows tagged with their source, quarantining invalid lines."""
    return ingest.scan_folder(
        Warehouse.scratch(spark), _restore_event_folder(spark, data_dir)
    )


def evolve_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all event files to one table with schema evolution, returning undeclared values as arrays."""
    warehouse = Warehouse.scratch(spark)
    evolution.append_folder(warehouse, _restore_event_folder(spark, data_dir), "events")
    return evolution.read_with_extras_as_arrays(warehouse, "events")


def build_customers_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``customers`` from the four monthly files and the item file. The result is empty if any is rejected."""
    warehouse = Warehouse.scratch(spark)
    root = landing_archive(spark, data_dir).restore(
        *(f"{EVENT_FOLDER}/{name}" for name in MONTHLY_FILES), ITEM_CSV
    )
    try:
        build_from_files(
            warehouse,
            f"{root}/{EVENT_FOLDER}",
            f"{root}/{ITEM_CSV}",
            file_names=MONTHLY_FILES,
        )
    except RefusedFileError as error:
        log.error("%s", error)
        return enrich(
            _empty_df(spark, EVENT_FILE_SCHEMA), _empty_df(spark, ITEM_FILE_SCHEMA)
        )
    return warehouse.read(CUSTOMERS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of the event and item files and return them with their rejection reasons."""
    event_text, item_text = _event_and_item_text(spark, data_dir)
    parsed_lines = [
        parse_lines(event_text, EVENT_FILE_SCHEMA),
        parse_lines(item_text, ITEM_FILE_SCHEMA),
    ]
    return ingest.store_quarantine(Warehouse.scratch(spark), parsed_lines)


def csv_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the physical lines, excluding the header, in every landing file regardless of type."""
    archive = landing_archive(spark, data_dir)
    root = archive.restore(*archive.header_lines)
    return _with_relative_paths(
        root,
        files.line_counts(
            read_text(spark, [f"{root}/{path}" for path in archive.header_lines])
        ),
    )


def reconcile_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each event and item file's physical line count with its blank, invalid and valid line counts."""
    root = landing_archive(spark, data_dir).restore(EVENT_FOLDER, ITEM_CSV)
    event_counts_df = files.reconcile_lines(
        read_folder(spark, f"{root}/{EVENT_FOLDER}"), EVENT_FILE_SCHEMA
    )
    item_counts_df = files.reconcile_lines(
        read_text(spark, [f"{root}/{ITEM_CSV}"], skip_unreadable=True), ITEM_FILE_SCHEMA
    )
    return _with_relative_paths(root, union_all([event_counts_df, item_counts_df]))


def normalize_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canonical session ID in the event files with its number of raw variants."""
    event_text, _ = _event_and_item_text(spark, data_dir)
    return files.session_spellings(event_text)


def file_row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each event file that are not loaded, removed as duplicates, retained and categorized."""
    return files.reconcile_pipeline_rows(*_event_and_item_text(spark, data_dir))
