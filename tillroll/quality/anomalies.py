"""Detect anomalies in data that passes validation: unusual daily volumes, price outliers and spelling variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    isnotnull,
    isnull,
    last,
    lead,
    lower,
    percentile,
    regexp_replace,
    size,
    sort_array,
    unix_date,
    when,
    xxhash64,
)

from tillroll.functions.times import utc_day
from tillroll.operators.dedup import drop_null_times
from tillroll.operators.lookup import lookup
from tillroll.operators.ranking import first_per_key
from tillroll.schemas import PURCHASE
from tillroll.scratch import materialize

BUSY_DAY_SHARE = 0.1
DOUBLE_LOAD_SHARE = 0.5

_PADDING = r"(?U)\A\s++|(?<!\s)\s++\z"


def daily_volumes(
    events: DataFrame,
    window_days: int = 3,
    factor: float = 2.0,
    max_gap_days: int = 366,
) -> DataFrame:
    """Return ``event_rows``, the ``usual_rows`` baseline, ``copied_share`` and a ``verdict`` for each UTC day.

    The baseline is the median row count of the ``window_days`` nearest non-empty days on either side.
    ``copied_share`` is the fraction of the day's distinct rows that have duplicates. A day is *doubled* if most
    do, and otherwise *high* or *low* if it deviates from the baseline by ``factor`` or more. Every empty day
    between two active days (see :func:`_calendar`) is *missing*. For a gap longer than ``max_gap_days``, such as
    one after a default date in 1970, only the first and last day are reported.

    The window functions process one row per day, regardless of table size.
    """
    row_count = col("event_rows")
    baseline = col("usual_rows")
    day = col("event_day")
    row_hash = xxhash64(*events.columns, *map(isnull, events.columns))
    grouped_rows = drop_null_times(events).groupBy(
        utc_day("event_time").alias("event_day"), row_hash
    )
    daily_df = materialize(
        grouped_rows.count()
        .groupBy(day)
        .agg(
            F.sum("count").alias("event_rows"),
            avg((col("count") > 1).cast("int")).alias("copied_share"),
        )
    )
    windowed_df, neighbor_counts = daily_df, []
    for side, window in (
        ("earlier", Window.orderBy(day)),
        ("later", Window.orderBy(day.desc())),
    ):
        windowed_df = windowed_df.withColumn(
            side, collect_list(row_count).over(window.rowsBetween(1 - window_days, 0))
        )
        neighbor_counts.append(
            last(side, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
    middle_values = (
        get("around", floor((size("around") - offset) / 2).cast("int"))
        for offset in (0, 1)
    )
    volume_status = (
        when(row_count == 0, "missing")
        .when(col("copied_share") > DOUBLE_LOAD_SHARE, "doubled")
        .when(row_count * factor <= baseline, "low")
        .when(row_count >= baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        windowed_df.join(_calendar(daily_df, max_gap_days), "event_day", "full")
        .fillna(0, ["event_rows", "copied_share"])
        .withColumn(
            "around", sort_array(flatten(array_compact(array(*neighbor_counts))))
        )
        .withColumn("usual_rows", sum(middle_values) / 2)
        .select(
            day, row_count, baseline, "copied_share", volume_status.alias("verdict")
        )
    )


def _calendar(daily_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Return the dates between active days. An active day has at least 10% of the row-weighted median volume."""
    row_count = col("event_rows")
    epoch_day = unix_date("event_day")
    weighted_median = (
        daily_df.agg(percentile(row_count, 0.5, row_count)).first()[0] or 0
    )
    gap_start = epoch_day + 1
    gap_end = lead(epoch_day).over(Window.orderBy("event_day")) - 1
    gaps_df = daily_df.filter(row_count >= BUSY_DAY_SHARE * weighted_median).select(
        gap_start.alias("first"), gap_end.alias("last")
    )
    gap_days = expr(
        f"if(last - first < {max_gap_days}, sequence(first, last), array(first, last))"
    )
    epoch_days_df = gaps_df.filter("first <= last").select(
        explode(gap_days).alias("number")
    )
    return epoch_days_df.select(date_from_unix_date("number").alias("event_day"))


def price_outliers(events: DataFrame, factor: int = 10) -> DataFrame:
    """Return prices that are non-positive or more than ``factor`` times above or below the product's ``usual_price``.

    ``usual_price`` is the product's most frequent positive price.
    """
    price = col("price")
    mode_price = col("usual_price")
    price_counts_df = materialize(
        events.dropna(subset=["product_id", "price"])
        .groupBy("product_id", price)
        .agg(
            count("*").alias("row_count"),
            count_if(col("event_type") == PURCHASE).alias("purchase_rows"),
        )
    )
    reason = (
        when(price <= 0, "not_positive")
        .when(price > mode_price * factor, "too_high")
        .when(price * factor < mode_price, "too_low")
    )
    joined_df = lookup(
        price_counts_df,
        _mode_per_key(price_counts_df.filter(price > 0), "product_id", "price"),
        ["product_id"],
    )
    return joined_df.withColumn("reason", reason).filter(isnotnull("reason"))


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return values of ``column`` that differ from the most frequent ``usual_spelling`` only in case or padding.

    Padding is any leading or trailing Unicode whitespace. Deduplication and all reports compare strings
    exactly, so they treat each variant as a distinct value.
    """
    spellings_df = materialize(
        df.filter(isnotnull(column))
        .groupBy(col(column).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .withColumn("label", lower(regexp_replace("spelling", _PADDING, "")))
    )
    joined_df = lookup(
        spellings_df, _mode_per_key(spellings_df, "label", "spelling"), ["label"]
    )
    return joined_df.filter(col("spelling") != col("usual_spelling")).drop("label")


def _mode_per_key(counts_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's mode by ``row_count`` as ``usual_<value_col>``, breaking ties by the smallest value."""
    mode_df = first_per_key(counts_df, [key_col], [desc("row_count"), asc(value_col)])
    return mode_df.select(key_col, col(value_col).alias(f"usual_{value_col}"))
