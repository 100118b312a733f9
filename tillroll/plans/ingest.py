"""Ingest CSV files into typed tables."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, min_by, when

from tillroll.errors import RefusedFileError
from tillroll.frames import union_all
from tillroll.quality.row_counts import count_table_rows
from tillroll.scratch import materialize
from tillroll.sinks.warehouse import Warehouse, to_table_name
from tillroll.sources.csv_files import (
    CsvText,
    list_csv_files,
    read_folder,
    read_text,
    stem,
)
from tillroll.sources.csv_parser import (
    BAD,
    BLANK,
    ENCODING,
    EVENT_FILE_SCHEMA,
    ITEM_DETAILS_FILE_SCHEMA,
    SHAPE,
    FileSchema,
    bad_lines,
    good_rows,
    parse_lines,
    build_quarantine_rows,
    source_name,
)
from tillroll.sources.csv_records import assemble_records
from tillroll.sources.open_schema import infer_file_schema

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
REFUSED = "refused"
CONCURRENT_FILES = 8


@dataclass(frozen=True)
class LoadReport:
    """Result of loading one file. Line counts are None if the file was not read.

    ``missing_columns`` are in the schema but not in the header, and are loaded as null. ``ignored_columns`` are
    header columns that are not in the schema or duplicate an earlier column, and are not stored.
    """

    path: str
    table: str
    status: str
    table_rows: int | None = None
    csv_lines: int | None = None
    blank_lines: int | None = None
    bad_by_reason: dict[str, int] = field(default_factory=dict)
    first_bad_line: str | None = None
    missing_columns: tuple[str, ...] = ()
    ignored_columns: tuple[str, ...] = ()
    inferred_schema: str | None = None
    problem: str | None = None

    @property
    def passed(self) -> bool:
        return self.status != REFUSED


class LineCounter:
    """Parses one file and collects line metrics during the table write, avoiding a second read."""

    def __init__(self, text: CsvText, schema: FileSchema):
        (header,) = text.headers.values()
        used_positions = {header.index(name) for name in schema if name in header}
        self._columns = {
            "missing_columns": tuple(name for name in schema if name not in header),
            "ignored_columns": tuple(
                name
                for position, name in enumerate(header)
                if position not in used_positions
            ),
        }
        self._reasons = [ENCODING, SHAPE, *schema]
        self._observation = Observation()
        parsed_df = parse_lines(text, schema).observe(
            self._observation,
            F.count("*").alias("csv_lines"),
            F.count(when(col("status") == BLANK, 1)).alias("blank_lines"),
            array(
                *(F.count(when(col("reason") == reason, 1)) for reason in self._reasons)
            ).alias("bad_lines"),
            min_by("line_text", when(col("status") == BAD, col("line_id"))).alias(
                "first_bad_line"
            ),
        )
        self.good_rows = good_rows(parsed_df)

    def findings(self) -> dict:
        """Return the file's metrics as :class:`LoadReport` fields. Call only after writing :attr:`good_rows`."""
        metrics = self._observation.get
        bad_counts = {
            reason: count
            for reason, count in zip(
                self._reasons, metrics.pop("bad_lines"), strict=True
            )
            if count
        }
        return {**metrics, "bad_by_reason": bad_counts, **self._columns}


def _log_report(report: LoadReport) -> LoadReport:
    has_issues = (
        report.problem
        or report.bad_by_reason
        or report.missing_columns
        or report.ignored_columns
    )
    log.log(logging.WARNING if has_issues else logging.INFO, "%s", report)
    return report


def load_file(
    warehouse: Warehouse,
    path: str,
    schema: FileSchema = EVENT_FILE_SCHEMA,
    *,
    table: str | None = None,
    skip_existing: bool = False,
) -> LoadReport:
    """Load one file into a table, named after the file by default.

    If the file is missing or has any invalid line, it is rejected entirely and any existing table is left
    unchanged. Otherwise the table is overwritten. With ``skip_existing``, an existing table is kept and the
    file is not opened.
    """
    table = table or to_table_name(stem(path))
    warehouse.recover(table)
    if skip_existing and warehouse.exists(table):
        return _log_report(
            LoadReport(path, table, SKIPPED, warehouse.read(table).count())
        )

    metrics = {}
    try:
        counter = LineCounter(read_text(warehouse.spark, [path]), schema)
        with warehouse.replacing(table, counter.good_rows) as staged_df:
            metrics = counter.findings()
            if bad_line_count := sum(metrics["bad_by_reason"].values()):
                raise RefusedFileError(f"{path} has {bad_line_count} bad lines")
            table_rows = staged_df.count()
    except RefusedFileError as exc:
        return _log_report(
            LoadReport(path, table, REFUSED, problem=str(exc), **metrics)
        )
    return _log_report(LoadReport(path, table, LOADED, table_rows, **metrics))


def load_open_schema_file(
    warehouse: Warehouse, path: str, declared_schema: FileSchema = EVENT_FILE_SCHEMA
) -> LoadReport:
    """Load a file's valid rows using exactly the columns in its header, inferring undeclared types."""
    table = to_table_name(stem(path))
    try:
        text, schema = infer_file_schema(
            read_text(warehouse.spark, [path]), declared_schema
        )
    except RefusedFileError as exc:
        return _log_report(LoadReport(path, table, REFUSED, problem=str(exc)))
    counter = LineCounter(text, schema)
    table_df = warehouse.replace(table, counter.good_rows)
    metrics = {**counter.findings(), "inferred_schema": table_df.schema.simpleString()}
    return _log_report(LoadReport(path, table, LOADED, table_df.count(), **metrics))


def load_multiline_file(
    warehouse: Warehouse, path: str, schema: FileSchema = ITEM_DETAILS_FILE_SCHEMA
) -> LoadReport:
    """Load the valid records of a multiline CSV file and write invalid ones to ``<table>_quarantine``."""
    table = to_table_name(stem(path))
    try:
        text = read_text(warehouse.spark, [path])
    except RefusedFileError as exc:
        return _log_report(LoadReport(path, table, REFUSED, problem=str(exc)))

    records = assemble_records(text)
    parsed_df = _parse_once(records.text, schema)
    quarantine_df = warehouse.replace(
        f"{table}_quarantine", bad_lines(parsed_df).unionByName(records.misshapen)
    )
    table_df = warehouse.replace(table, good_rows(parsed_df))
    bad_counts = dict(quarantine_df.groupBy("reason").count().collect())
    return _log_report(
        LoadReport(
            path,
            table,
            LOADED,
            table_df.count(),
            text.lines.count(),
            bad_by_reason=bad_counts,
        )
    )


def load_concurrently(
    warehouse: Warehouse, paths: Sequence[str], load_fn: Callable[[str], LoadReport]
) -> list[LoadReport]:
    """Run ``load_fn`` on several files concurrently, so that small files do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_FILES) as pool:
        wrap_target = inheritable_thread_target(warehouse.spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(load_fn), path)
            for path in paths
        ]
        return [future.result() for future in futures]


def ingest_folder(
    warehouse: Warehouse, folder: str, schema: FileSchema = EVENT_FILE_SCHEMA
) -> list[LoadReport]:
    """Load each CSV in ``folder`` that has no table yet. A rejected file does not stop the others.

    A table exists only once it is fully written, so rerunning this resumes an interrupted load.
    """
    paths = list_csv_files(warehouse.spark, folder)
    return load_concurrently(
        warehouse,
        paths,
        lambda path: load_file(warehouse, path, schema, skip_existing=True),
    )


def ingest_open_schema_folder(
    warehouse: Warehouse, folder: str, declared_schema: FileSchema = EVENT_FILE_SCHEMA
) -> list[LoadReport]:
    """Run :func:`load_open_schema_file` for each CSV in ``folder``."""
    paths = list_csv_files(warehouse.spark, folder)
    return load_concurrently(
        warehouse,
        paths,
        lambda path: load_open_schema_file(warehouse, path, declared_schema),
    )


def scan_folder(
    warehouse: Warehouse,
    folder: str,
    schema: FileSchema = EVENT_FILE_SCHEMA,
    *,
    quarantine: str = "quarantine",
) -> DataFrame:
    """Return the valid rows of all CSVs in ``folder`` with their ``source_name``.

    Invalid lines and the names of files without a header are written to the ``quarantine`` table.
    """
    text = read_folder(warehouse.spark, folder)
    parsed_df = _parse_once(text, schema)
    warehouse.replace(quarantine, build_quarantine_rows(text, parsed_df))
    return good_rows(parsed_df, source_name())


def scan_folder_into(
    warehouse: Warehouse,
    folder: str,
    table: str,
    schema: FileSchema = EVENT_FILE_SCHEMA,
) -> dict[str, int]:
    """Like :func:`scan_folder`, but write directly to ``table`` and ``<table>_quarantine`` and return their row counts.

    Valid rows are written once. Only files with invalid lines are read again, to quarantine those lines.
    """
    text = read_folder(warehouse.spark, folder)
    observation = Observation()
    quarantine = f"{table}_quarantine"
    bad_paths = collect_set(when(col("status") == BAD, col("file_path"))).alias(
        "flawed"
    )
    with warehouse.replacing(
        table,
        good_rows(
            parse_lines(text, schema).observe(observation, bad_paths), source_name()
        ),
    ):
        bad_files_text = read_text(warehouse.spark, sorted(observation.get["flawed"]))
        warehouse.replace(
            quarantine, build_quarantine_rows(text, parse_lines(bad_files_text, schema))
        )
    return count_table_rows(warehouse.read_all([table, quarantine]))


def store_quarantine(
    warehouse: Warehouse, parsed_dfs: Sequence[DataFrame], table: str = "quarantine"
) -> DataFrame:
    """Overwrite ``table`` with the invalid lines from ``parsed_dfs`` and return it."""
    return warehouse.replace(table, union_all(map(bad_lines, parsed_dfs)))


def _parse_once(text: CsvText, schema: FileSchema) -> DataFrame:
    """Parse and materialize the lines for reuse. Only invalid lines keep their text and ID."""
    is_bad = col("status") == BAD
    parsed_df = parse_lines(text, schema)
    return materialize(
        parsed_df.withColumns(
            {name: when(is_bad, col(name)) for name in ("line_id", "line_text")}
        )
    )
