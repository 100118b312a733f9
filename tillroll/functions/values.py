"""Strict parsers that convert CSV string fields to typed values.

Each parser takes a string column and returns null for invalid input, so callers can distinguish
invalid from missing values by checking whether the input was null. Spark's casts alone are too
lenient for this: they trim whitespace and accept exponents, partial dates and named time zones.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    substring_index,
    translate,
    when,
)

Parser = Callable[[Column], Column]

# Strings treated as null in any column (the defaults of pandas' CSV reader).
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = r"-?\d++"
_ID = rf"{_INTEGER}(?:\.0++)?"
_NUMBER = rf"{_INTEGER}(?:\.\d++)?"
_LOCAL_TIME = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_ZONE = r"(?: UTC|Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
_CANONICAL_UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_UUID = rf"(?i:{_CANONICAL_UUID}|[0-9a-f]{{32}})"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def nullify_markers(text: Column) -> Column:
    return when(~text.isin(*NULL_MARKERS), text)


def parse_text(text: Column) -> Column:
    """Return the input unchanged; any string is valid."""
    return text


def parse_instant(text: Column) -> Column:
    """Parse a valid timestamp with up to six fractional digits and an optional time zone (default UTC)."""
    text_with_zone = when(matches(text, _LOCAL_TIME + _ZONE), text).when(
        matches(text, _LOCAL_TIME), concat(text, lit("Z"))
    )
    return text_with_zone.try_cast("timestamp")


def _extract_id_digits(text: Column) -> Column:
    return when(matches(text, _ID), substring_index(text, ".", 1))


def parse_id32(text: Column) -> Column:
    """Parse a 32-bit ID. Accepts ``12.0`` as 12, since exporters write that form in columns with nulls."""
    return _extract_id_digits(text).try_cast("int")


def parse_id64(text: Column) -> Column:
    """Parse a 64-bit ID in the same format as :func:`parse_id32`, without an intermediate cast to double."""
    return _extract_id_digits(text).try_cast("bigint")


def parse_price(text: Column) -> Column:
    """Parse an amount as ``decimal(10,2)``, rounding half away from zero."""
    return when(matches(text, _NUMBER), text).try_cast("decimal(10,2)")


def parse_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 format. Accepts any case, with or without hyphens and braces."""
    digits = lower(translate(text, "{}-", ""))
    hyphenated = regexp_replace(
        digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(matches(text, _CANONICAL_UUID), text).when(
        matches(text, rf"{_UUID}|\{{{_UUID}\}}"), hyphenated
    )


def parse_integer(text: Column) -> Column:
    return when(matches(text, _INTEGER), text).try_cast("bigint")


def parse_number(text: Column) -> Column:
    return when(matches(text, _NUMBER), text).try_cast("double")


def parse_boolean(text: Column) -> Column:
    return when(matches(text, "(?i:true|false)"), text).try_cast("boolean")
