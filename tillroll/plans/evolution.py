"""Schema evolution for event tables: add a string column for each undeclared header name in the input files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when

from tillroll.errors import RefusedFileError
from tillroll.functions.values import parse_text
from tillroll.plans.ingest import LOADED, REFUSED, SKIPPED, LineCounter
from tillroll.sinks.warehouse import Warehouse, to_table_name
from tillroll.sources.csv_files import list_csv_files, read_text, stem
from tillroll.sources.csv_parser import (
    EVENT_FILE_SCHEMA,
    good_rows,
    parse_lines,
    source_name,
)

log = logging.getLogger(__name__)

# Table metadata key that lists the header names added as columns.
_ADDED_HEADERS_KEY = "added_headers"


@dataclass(frozen=True)
class SchemaEvolutionReport:
    """Result of loading one file: the header names it added to the table and its invalid line counts by reason."""

    path: str
    status: str
    added_columns: tuple[str, ...] = ()
    bad_by_reason: dict[str, int] | None = None
    problem: str | None = None

    @property
    def passed(self) -> bool:
        return self.status != REFUSED


def column_for(header_name: str) -> str:
    """Return the column name for an undeclared header. Headers may contain any character or differ only in case."""
    return f"extra_{to_table_name(header_name)}"


def append_folder(
    warehouse: Warehouse, input_dir: str, table: str
) -> list[SchemaEvolutionReport]:
    """Append the valid rows of each CSV file in ``input_dir`` not yet loaded into ``table``, keeping all columns.

    A file's rows and new columns are committed together. Existing rows are not rewritten and are null in new columns.
    """
    spark = warehouse.spark
    paths = list_csv_files(spark, input_dir)
    warehouse.ensure_batched(
        table,
        good_rows(parse_lines(read_text(spark, []), EVENT_FILE_SCHEMA), source_name()),
    )
    reports = [_append_file(warehouse, path, table) for path in paths]
    for report in reports:
        log.info("%s", report)
    return reports


def _append_file(warehouse: Warehouse, path: str, table: str) -> SchemaEvolutionReport:
    batch = f"file-{to_table_name(stem(path))}"
    if warehouse.has_batch(table, batch):
        return SchemaEvolutionReport(path, SKIPPED)
    try:
        text = read_text(warehouse.spark, [path])
    except RefusedFileError as error:
        return SchemaEvolutionReport(path, REFUSED, problem=str(error))

    extra_schema = dict.fromkeys(
        (name for name in text.headers[path] if name not in EVENT_FILE_SCHEMA),
        parse_text,
    )
    counter = LineCounter(text, {**EVENT_FILE_SCHEMA, **extra_schema})
    valid_df = counter.good_rows.toDF(
        *EVENT_FILE_SCHEMA, *map(column_for, extra_schema)
    ).withColumn("source_name", lit(stem(path)))
    known_headers = warehouse.notes(table).get(_ADDED_HEADERS_KEY, [])
    new_headers = tuple(name for name in extra_schema if name not in known_headers)
    warehouse.append_widening(
        table,
        valid_df,
        batch,
        notes={_ADDED_HEADERS_KEY: [*known_headers, *new_headers]},
    )
    return SchemaEvolutionReport(
        path, LOADED, new_headers, counter.findings()["bad_by_reason"]
    )


def read_with_extras_as_arrays(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the table with a fixed schema, collapsing added columns into ``extra_names`` and ``extra_values``.

    Both arrays cover only non-null values and are sorted by header name.
    """
    names = sorted(warehouse.notes(table).get(_ADDED_HEADERS_KEY, []))
    values = [col(column_for(name)) for name in names]
    non_null_names = [
        when(value.isNotNull(), name) for name, value in zip(names, values, strict=True)
    ]
    elements = {"extra_names": non_null_names, "extra_values": values}
    array_columns = {
        name: array_compact(array(*exprs)).cast("array<string>")
        for name, exprs in elements.items()
    }
    return (
        warehouse.read(table).withColumns(array_columns).drop(*map(column_for, names))
    )
