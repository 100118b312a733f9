"""Microsecond-precision timestamp arithmetic, and UTC truncation independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def gap_micros(end: Column | str, start: Column | str) -> Column:
    """Return ``end - start`` as an exact number of microseconds, or null if either is null."""
    return unix_micros(end) - unix_micros(start)


def gap_seconds(end: Column | str, start: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds, for display. Use :func:`gap_micros` for comparisons."""
    return gap_micros(end, start) / 1e6


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return trunc(utc_day(timestamp), "month")
