"""Approximate aggregations using mergeable sketches. Each scans the events once and shuffles only the sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillroll.frames import create_local_df
from tillroll.functions.measures import total
from tillroll.functions.times import utc_day

HLL_LOG2_BUCKETS = 14  # A standard error of 0.8%.
QUANTILE_ACCURACY = 2_000  # A rank error of at most 1/2000.
MAX_TRACKED_VALUES = 3_000  # A count error below 0.1% of the total row count.


def estimate_distinct_visitors(events: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct users and sessions per day, per month and overall.

    Daily HyperLogLog sketches are merged, so a user active on multiple days is counted once.
    """
    sketch_columns = {"approx_users": "user_id", "approx_sessions": "user_session"}

    def build_hll_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which are valid values here.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), HLL_LOG2_BUCKETS
        )

    def build_period(grain: str, start: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.cast("date").alias("period_start")
        )

    daily_sketches = (
        events.filter(isnotnull("event_time"))
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("row_count"),
            *(
                build_hll_sketch(column).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    periods = array(
        build_period("day", col("day")),
        build_period("month", trunc("day", "month")),
        build_period("all", lit(None)),
    )
    default_total_row = create_local_df(events.sparkSession, [("all",)], "grain string")
    return (
        daily_sketches.select(inline(periods), "row_count", *sketch_columns)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            total("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def estimate_price_quantiles(
    events: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate price percentiles per event type. Each is an observed price, not an interpolated one."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        events.filter(isnotnull("price"))
        .groupBy("event_type")
        .agg(
            count("*").alias("priced_rows"),
            percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
        .select(
            "event_type", "priced_rows", posexplode("prices").alias("slot", "price")
        )
        .select(
            "event_type",
            lit(list(percentiles))[col("slot")].alias("percentile_no"),
            "priced_rows",
            "price",
        )
    )


def find_heavy_hitters(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most frequent values in each of ``columns``, with approximate counts.

    Values in at least 1% of the rows are always reported; values in less than 0.5% never are.
    """
    min_support = 0.0075
    k = int(1 / min_support) + 50

    def estimate_top_k(column: str) -> Column:
        top_values = call_function(
            "approx_top_k", col(column), lit(k), lit(MAX_TRACKED_VALUES)
        )
        string_values = top_values.cast(
            "array<struct<key_value string, approx_rows bigint>>"
        )
        return struct(lit(column).alias("column_name"), string_values.alias("values"))

    return (
        events.agg(
            array(*map(estimate_top_k, columns)).alias("columns"),
            count("*").alias("total_rows"),
        )
        .select(inline("columns"), "total_rows")
        .select("column_name", inline("values"), "total_rows")
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") >= min_support * col("total_rows"))
        )
    )
