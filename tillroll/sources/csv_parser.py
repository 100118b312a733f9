"""Classify CSV lines as good, blank or bad, and parse the good ones into typed records."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from tillroll.frames import create_local_df
from tillroll.functions import values
from tillroll.functions.csv_fields import split_fields, unquote
from tillroll.sources.csv_files import CSV_SUFFIX, CsvText

FileSchema = Mapping[str, values.Parser]

EVENT_FILE_SCHEMA: FileSchema = {
    "event_time": values.parse_instant,
    "event_type": values.parse_text,
    "product_id": values.parse_id32,
    "price": values.parse_price,
    "user_id": values.parse_id64,
    "user_session": values.parse_uuid,
}
ITEM_FILE_SCHEMA: FileSchema = {
    "product_id": values.parse_id32,
    "category_id": values.parse_id64,
    "category_code": values.parse_text,
    "brand": values.parse_text,
}
ITEM_DETAILS_FILE_SCHEMA: FileSchema = {
    **ITEM_FILE_SCHEMA,
    "description": values.parse_text,
}

GOOD, BLANK, BAD = "good", "blank", "bad"
ENCODING = "encoding"
SHAPE = "shape"
UNREADABLE = "unreadable"


def parse_lines(csv_text: CsvText, schema: FileSchema) -> DataFrame:
    """Parse the lines of ``csv_text``, adding a ``status``, ``reason`` and typed ``record`` to each.

    Columns are resolved against each file's header: duplicate names use the first occurrence, missing columns
    are null and extra columns are ignored. A bad line's reason is ``ENCODING`` for invalid UTF-8, ``SHAPE`` for
    malformed quoting or a wrong field count, and otherwise the first column in header order with an invalid value.
    """
    line_columns = csv_text.lines.columns
    steps, result_generator = _build_parsing_steps(
        csv_text.lines.sparkSession, tuple(schema.items())
    )
    df = csv_text.lines.withColumn(
        "layout", _header_layout(csv_text.headers, list(schema))
    )
    for step in steps:
        df = df.withColumns(step)
    return df.select(*line_columns, result_generator)


@lru_cache(maxsize=16)
def _build_parsing_steps(
    _session: SparkSession, schema: tuple[tuple[str, values.Parser], ...]
) -> tuple[list[dict[str, Column]], Column]:
    """Build the projections that parse a line and the generator that emits the result columns.

    Each step is a separate projection, so Spark evaluates its columns once per line. Building
    the expressions takes longer than loading a small file, so they are cached per session.
    """
    unquoted_cols = {}
    nullified_cols = {}
    typed_cols = {}
    record_fields = []
    errors = [
        when(~is_valid_utf8("line_text"), _error_struct(lit(-2), ENCODING)),
        when(
            isnull("fields") | (size("fields") != col("layout.width")),
            _error_struct(lit(-1), SHAPE),
        ),
    ]
    for index, (name, parse) in enumerate(schema):
        text_col = f"text{index}"
        value_col = f"value{index}"
        position = col("layout.positions")[index]
        unquoted_cols[text_col] = unquote(get("fields", position))
        nullified_cols[text_col] = values.nullify_markers(col(text_col))
        typed_cols[value_col] = parse(col(text_col))
        errors.append(
            when(isnotnull(text_col) & isnull(value_col), _error_struct(position, name))
        )
        record_fields.append(col(value_col).alias(name))

    is_blank = col("line_text") == ""
    fields = {"fields": split_fields(col("line_text"))}
    reason = {"reason": when(~is_blank, least(*errors)["reason"])}
    status = when(is_blank, BLANK).when(isnull("reason"), GOOD).otherwise(BAD)
    result = struct(
        status.alias("status"), "reason", struct(*record_fields).alias("record")
    )
    # The generator blocks predicate pushdown. Without it, a pushed-down filter on status would
    # re-parse every line once per field.
    return [fields, unquoted_cols, nullified_cols, typed_cols, reason], inline(
        array(result)
    )


def _error_struct(position: Column, reason: str) -> Column:
    return struct(position.alias("position"), lit(reason).alias("reason"))


def _header_layout(
    headers: Mapping[str, tuple[str, ...]], column_names: Sequence[str]
) -> Column:
    """Return a struct of each line's header ``width`` and the ``positions`` of ``column_names`` (-1 if absent)."""

    def build_layout(header: tuple[str, ...]) -> Column:
        positions = ", ".join(
            str(header.index(name) if name in header else -1) for name in column_names
        )
        return expr(f"struct({len(header)} AS width, array({positions}) AS positions)")

    paths_by_header = defaultdict(list)
    for path, header in headers.items():
        paths_by_header[header].append(path)
    most_common, *other_headers = sorted(
        paths_by_header, key=lambda header: -len(paths_by_header[header])
    ) or [()]
    layout = build_layout(most_common)
    for header in other_headers:
        layout = when(
            col("file_path").isin(paths_by_header[header]), build_layout(header)
        ).otherwise(layout)
    return layout


def source_name() -> Column:
    """Return each line's source file name without the folder or ``.csv`` extension."""
    file_name = substring_index("file_path", "/", -1)
    return left(file_name, length(file_name) - len(CSV_SUFFIX)).alias("source_name")


def good_rows(parsed_df: DataFrame, *leading_cols: Column | str) -> DataFrame:
    """Select ``leading_cols`` followed by the typed columns from the good lines."""
    return parsed_df.filter(col("status") == GOOD).select(*leading_cols, "record.*")


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of the bad lines, with their source file and rejection reason."""
    return parsed_df.filter(col("status") == BAD).select(
        "line_id", "file_path", "line_text", "reason"
    )


def build_quarantine_rows(csv_text: CsvText, parsed_df: DataFrame) -> DataFrame:
    """Return the bad lines of ``parsed_df``, plus a row with null line columns for each unreadable file."""
    rows = ((path, UNREADABLE) for path in csv_text.unreadable)
    unreadable_df = create_local_df(
        parsed_df.sparkSession, rows, "file_path string, reason string"
    )
    return bad_lines(parsed_df).unionByName(unreadable_df, allowMissingColumns=True)
