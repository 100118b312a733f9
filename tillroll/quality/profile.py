"""Profile incoming data: column statistics and arrival latency."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    grouping,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.frames import create_local_df, union_with_source
from tillroll.functions.measures import total
from tillroll.functions.times import gap_micros, to_micros, utc_day
from tillroll.schemas import EVENT_COLUMNS


def column_profile(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the row count, null count, exact distinct count and top value frequency per table and column."""
    combined_df = union_with_source(tables)
    has_value = greatest(lit(False), *map(isnotnull, columns))
    value_counts_df = (
        combined_df.groupingSets(
            [["source_table", name] for name in columns], "source_table", *columns
        )
        .agg(
            coalesce(*(when(grouping(name) == 0, name) for name in columns)).alias(
                "column_name"
            ),
            count("*").alias("rows"),
        )
        .select("source_table", "column_name", "rows", has_value.alias("filled"))
    )
    # Add a zero-count row for each table and column so that empty tables appear in the result.
    placeholders_df = create_local_df(
        combined_df.sparkSession,
        ((table, name, 0, False) for table in tables for name in columns),
        "source_table string, column_name string, rows bigint, filled boolean",
    )
    non_null_count = when(col("filled"), col("rows")).otherwise(0)
    return (
        value_counts_df.unionByName(placeholders_df)
        .groupBy("source_table", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - non_null_count).alias("null_rows"),
            count_if("filled").alias("distinct_values"),
            F.max(non_null_count).alias("top_value_rows"),
        )
    )


def arrival_delays(arrivals_df: DataFrame, event_log_df: DataFrame) -> DataFrame:
    """For each arrival day, count the rows in each delay bucket and the rows already in ``event_log_df``."""
    event = struct(*EVENT_COLUMNS).alias("event")
    delay = gap_micros("received_at", "event_time")
    hour_micros = to_micros(timedelta(hours=1))
    day_micros = to_micros(timedelta(days=1))
    delay_buckets = {
        "untimed_rows": delay.isNull(),
        "early_rows": delay < 0,
        "hour_rows": delay.between(0, hour_micros),
        "day_rows": (delay > hour_micros) & (delay <= day_micros),
        "later_rows": delay > day_micros,
    }
    arrival_counts_df = arrivals_df.groupBy(
        utc_day("received_at").alias("received_day"), event
    ).agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in delay_buckets.items()),
    )

    # The event log is far larger than the feed, so filter it to the days in the feed before shuffling.
    # The broadcast side has one row per calendar day, regardless of event volume.
    event_day = struct(utc_day("event_time").alias("day")).alias("event_day")
    existing_events_df = (
        event_log_df.select(event, event_day)
        .join(
            broadcast(arrivals_df.select(event_day).distinct()),
            "event_day",
            "left_semi",
        )
        .select("event", lit(True).alias("resent"))
        .distinct()
    )
    return (
        arrival_counts_df.join(existing_events_df, "event", "left")
        .groupBy("received_day")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", *delay_buckets)),
            total(when(col("resent"), col("row_count"))).alias("resent_rows"),
        )
    )


def month_mismatch_report(
    events: DataFrame, expected_months: Mapping[str, date]
) -> DataFrame:
    """Count rows per ``source_table`` and ``event_month``, flagging months other than the source's expected month."""
    expected_month_map = create_map(
        *(lit(value) for pair in expected_months.items() for value in pair)
    )
    counts_df = events.groupBy("source_table", "event_month").agg(
        count("*").alias("row_count")
    )
    return counts_df.withColumn(
        "misfiled", col("event_month") != expected_month_map[col("source_table")]
    )
