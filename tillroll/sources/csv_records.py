"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task; this module keeps files splittable.
Lines with an odd number of double quotes alternately open and close a multiline record, so a running
count of those lines identifies the record that each line belongs to.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    isnotnull,
    isnull,
    lit,
    shiftright,
    some,
    sort_array,
    struct,
    when,
)

from tillroll.functions.csv_fields import count_quotes, split_fields
from tillroll.operators.lookup import lookup
from tillroll.operators.ordered import look_back_in_blocks, sum_before
from tillroll.scratch import materialize
from tillroll.sources.csv_files import CsvText
from tillroll.sources.csv_parser import SHAPE

_LINE_COLUMNS = ("line_id", "file_path", "line_text")


@dataclass(frozen=True)
class AssembledRecords:
    """``text`` has one row per record to parse; ``misshapen`` has each malformed multiline record's first line."""

    text: CsvText
    misshapen: DataFrame


def assemble_records(csv_text: CsvText) -> AssembledRecords:
    """Reassemble the multiline records of one file. Single-line records pass through unchanged.

    One unbalanced quote can turn the rest of a file into a single record, so records are validated
    line by line first, and only well-formed records have their lines concatenated.
    """
    (header,) = csv_text.headers.values()
    lines = materialize(_with_record_no(csv_text.lines))
    fragments = lines.filter(isnotnull("record_no"))
    fragments = lookup(
        fragments,
        materialize(_find_malformed_records(fragments, len(header))),
        ["record_no"],
    )

    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))
    assembled = (
        fragments.filter(isnull("reason"))
        .groupBy("file_path", "record_no")
        .agg(
            F.min("line_id").alias("line_id"),
            array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )
    records = (
        lines.filter(isnull("record_no"))
        .select(*_LINE_COLUMNS)
        .unionByName(assembled.select(*_LINE_COLUMNS))
    )
    malformed_first_lines = fragments.filter(
        isnotnull("reason") & ~col("starts_inside")
    )
    return AssembledRecords(
        CsvText(csv_text.headers, records),
        malformed_first_lines.select(*_LINE_COLUMNS, "reason"),
    )


def _with_record_no(lines: DataFrame) -> DataFrame:
    """Flag lines that start or end inside a quoted field, and assign those lines a ``record_no``."""
    quote_parity = count_quotes(col("line_text")) % 2
    lines = look_back_in_blocks(
        lines, [], ["line_id"], odd_before=sum_before(quote_parity)
    )
    prior_odd_count = coalesce("odd_before", lit(0))
    starts_inside = prior_odd_count % 2 == 1
    ends_inside = (prior_odd_count + quote_parity) % 2 == 1
    return lines.select(
        *_LINE_COLUMNS,
        starts_inside.alias("starts_inside"),
        ends_inside.alias("ends_inside"),
        when(starts_inside | ends_inside, shiftright(prior_odd_count, 1)).alias(
            "record_no"
        ),
    )


def _find_malformed_records(fragments: DataFrame, num_fields: int) -> DataFrame:
    """Return the records that are unterminated, have malformed quoting or do not have ``num_fields`` fields."""
    # Once the open quotes at either end are balanced, each line must be valid CSV on its own.
    balanced_line = concat(
        when(col("starts_inside"), '"').otherwise(""),
        col("line_text"),
        when(col("ends_inside"), '"').otherwise(""),
    )
    is_valid = (
        every(isnotnull("commas"))
        & some(~col("ends_inside"))
        & (F.sum("commas") + 1 == num_fields)
    )
    return (
        fragments.withColumn("commas", array_size(split_fields(balanced_line)) - 1)
        .groupBy("record_no")
        .agg(is_valid.alias("is_sound"))
        .filter(~col("is_sound"))
        .select("record_no", lit(SHAPE).alias("reason"))
    )
