"""Root cause analysis for duplicates: breakdowns by day, user, source table and burst."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    some,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tillroll.frames import create_local_df, union_with_source, union_all
from tillroll.functions.measures import total
from tillroll.functions.times import gap_micros, to_micros, utc_day
from tillroll.operators.dedup import (
    COPIES,
    ONE_SECOND_RULE,
    DedupRule,
    counted_with_previous_time,
    drop_null_times,
)
from tillroll.operators.ordered import LookBack, max_before, apply_per_key, previous
from tillroll.operators.ranking import top_n_rows
from tillroll.operators.runs import merge_intervals
from tillroll.scratch import materialize

SAMPLE_ROWS = 150_000


def _count_rows_where(condition: Column) -> Column:
    return total(when(condition, col(COPIES)))


def find_duplicate_bursts(
    events: DataFrame, rule: DedupRule = ONE_SECOND_RULE
) -> DataFrame:
    """Return the key, time range and ``row_count`` of each run of two or more rows that deduplicates to one.

    Each duplicate defines an interval starting at the previous row. Only those few intervals are merged into bursts.
    """
    duplicates_df = counted_with_previous_time(
        drop_null_times(events, rule), rule
    ).filter(rule.is_repeat)
    intervals_df = materialize(
        duplicates_df.withColumnsRenamed(
            {rule.previous_time: "first_time", rule.time: "last_time"}
        )
    )
    bursts_df = merge_intervals(intervals_df, rule.keys, timedelta(0), [COPIES])
    return bursts_df.withColumn("row_count", col(COPIES) + 1).drop(COPIES)


def tolerance_sweep(
    events: DataFrame,
    tolerance_seconds: Sequence[int],
    rule: DedupRule = ONE_SECOND_RULE,
) -> DataFrame:
    """Count the rows that deduplication would keep and remove at each tolerance, in a single pass."""
    tolerance_counts = [
        struct(
            lit(tolerance).alias("tolerance_seconds"),
            _count_rows_where(
                replace(rule, tolerance=timedelta(seconds=tolerance)).is_new
            ).alias("rows_kept"),
        )
        for tolerance in tolerance_seconds
    ]
    return (
        counted_with_previous_time(events, rule)
        .agg(array(*tolerance_counts).alias("outcomes"), total(COPIES).alias("rows"))
        .select(inline("outcomes"), "rows")
        .select(
            "tolerance_seconds",
            "rows_kept",
            (col("rows") - col("rows_kept")).alias("rows_removed"),
        )
    )


def daily_duplicate_stats(
    events: DataFrame, rule: DedupRule = ONE_SECOND_RULE
) -> DataFrame:
    """Return exact and near duplicate counts and the duplicate rate per UTC day and event type."""
    removed_count = col("exact_copies") + col("near_repeats")
    return (
        counted_with_previous_time(drop_null_times(events, rule), rule)
        .groupBy(utc_day(rule.time).alias("event_day"), "event_type")
        .agg(
            F.sum(COPIES).alias("row_count"),
            _count_rows_where(rule.gap == 0).alias("exact_copies"),
            _count_rows_where(rule.is_repeat & (rule.gap > 0)).alias("near_repeats"),
        )
        .withColumns(
            {
                "rows_kept": col("row_count") - removed_count,
                "duplicate_share": removed_count / col("row_count"),
            }
        )
    )


def most_duplicated_users(
    events: DataFrame, limit: int, rule: DedupRule = ONE_SECOND_RULE
) -> DataFrame:
    """Return the top ``limit`` users by number of timestamped rows removed by deduplication."""
    user_stats_df = (
        counted_with_previous_time(
            drop_null_times(events, rule).filter(isnotnull("user_id")), rule
        )
        .groupBy("user_id")
        .agg(
            F.sum(COPIES).alias("row_count"),
            _count_rows_where(rule.is_new).alias("rows_kept"),
            _count_rows_where(rule.is_repeat).alias("rows_removed"),
        )
        .filter(col("rows_removed") > 0)
    )
    ranked_df = top_n_rows(
        user_stats_df, [desc("rows_removed"), asc("user_id")], limit, "user_rank"
    )
    return ranked_df.select("user_rank", *user_stats_df.columns)


def cross_table_duplicates(
    tables: Mapping[str, DataFrame], rule: DedupRule = ONE_SECOND_RULE
) -> DataFrame:
    """Return events that are kept by per-table deduplication but removed by deduplicating across all tables.

    ``tables`` must be in arrival order: among exact duplicates, the row in the earliest table is the original.
    """
    event_time = col(rule.time)
    table_indices = range(len(tables))
    combined_df = union_all(
        drop_null_times(table, rule).select(
            *rule.keys, event_time, lit(table_index).alias("table_no")
        )
        for table_index, table in enumerate(tables.values())
    )

    def add_previous_times(df: DataFrame, look_back: LookBack) -> DataFrame:
        distinct_times_df = df.groupBy(*rule.keys, event_time).agg(
            F.min("table_no").alias("first_table"),
            *(some(col("table_no") == n).alias(f"in_{n}") for n in table_indices),
        )
        measures = {
            f"before_in_{n}": max_before(when(col(f"in_{n}"), event_time))
            for n in table_indices
        }
        return look_back(
            distinct_times_df,
            rule.keys,
            [rule.time],
            **measures,
            **{rule.previous_time: previous(event_time)},
        )

    def is_cross_table_duplicate(table_index: int) -> Column:
        previous_time_col = f"before_in_{table_index}"
        is_new_in_table = isnull(previous_time_col) | (
            gap_micros(event_time, previous_time_col) > to_micros(rule.tolerance)
        )
        return (
            col(f"in_{table_index}")
            & is_new_in_table
            & (rule.is_repeat | (col("first_table") < table_index))
        )

    source_tables = array(
        *(
            when(is_cross_table_duplicate(table_index), name)
            for table_index, name in enumerate(tables)
        )
    )
    return (
        apply_per_key(combined_df, rule.keys, add_previous_times)
        .select(explode(source_tables).alias("source_table"), event_time, *rule.keys)
        .filter(isnotnull("source_table"))
    )


def estimated_removed_share(
    tables: Mapping[str, DataFrame],
    rule: DedupRule = ONE_SECOND_RULE,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Estimate the fraction of each table's timestamped rows that per-table deduplication would remove.

    Time is split into buckets slightly wider than the tolerance. For each key, only the earliest row in a
    bucket can be kept, and whether it is depends only on the previous bucket. Buckets are sampled by hash, so
    about twice ``sample_rows`` rows are shuffled regardless of table size, and the estimate is deterministic.
    Each bucket contributes 0 or 1, so the standard error is at most ``1 / sqrt(sample_rows)`` even on skewed data.
    The result is exact for a table with at most ``sample_rows`` rows.
    """
    timestamped_dfs = {
        name: drop_null_times(table, rule) for name, table in tables.items()
    }
    row_counts = dict.fromkeys(tables, 0) | dict(
        union_with_source(timestamped_dfs).groupBy("source_table").count().collect()
    )
    sample_rates = {
        name: min(1.0, sample_rows / max(row_count, 1))
        for name, row_count in row_counts.items()
    }

    bucket_width = to_micros(rule.tolerance) + 1
    time_micros = unix_micros(rule.time)
    bucket_start = time_micros - pmod(time_micros, lit(bucket_width))

    def sample_buckets(name: str) -> DataFrame:
        bucket = explode(array(bucket_start, bucket_start + bucket_width)).alias("cell")
        bucketed_df = timestamped_dfs[name].select(
            *rule.keys, time_micros.alias("time"), bucket
        )
        normalized_hash = xxhash64("cell", *rule.keys) / 2.0**64 + 0.5
        return bucketed_df.filter(normalized_hash <= sample_rates[name])

    in_bucket = col("time") >= col("cell")
    kept_counts_df = (
        union_with_source({name: sample_buckets(name) for name in tables})
        .groupBy("source_table", "cell", *rule.keys)
        .agg(
            F.min(when(in_bucket, col("time"))).alias("first"),
            F.max(when(~in_bucket, col("time"))).alias("before"),
        )
        .filter(
            isnotnull("first")
            & (isnull("before") | (col("first") - col("before") >= bucket_width))
        )
        .groupBy("source_table")
        .agg(count("*").alias("kept"))
    )
    sample_rates_df = create_local_df(
        kept_counts_df.sparkSession,
        ((name, row_counts[name], sample_rates[name]) for name in tables),
        "source_table string, timed_rows bigint, rate double",
    )
    kept_fraction = try_divide(
        coalesce("kept", lit(0)) / col("rate"), col("timed_rows")
    )
    return sample_rates_df.join(kept_counts_df, "source_table", "left").select(
        "source_table",
        "timed_rows",
        greatest(1 - kept_fraction, lit(0.0)).alias("approx_removed_share"),
    )
