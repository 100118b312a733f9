"""Gap-based sessionization: merge each key's time intervals into runs, such as duplicate bursts or visits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from tillroll.functions.times import gap_micros, to_micros
from tillroll.operators.ordered import LookBack, max_before, apply_per_key


def events_to_intervals(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Convert each event to a zero-length interval, dropping events with a null timestamp."""
    timestamped = events.filter(col(time_col).isNotNull())
    return timestamped.withColumns(
        {"first_time": col(time_col), "last_time": col(time_col)}
    ).drop(time_col)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge intervals with the same key that overlap or are at most ``max_gap`` apart.

    Input and output share the same columns: ``keys``, ``first_time``, ``last_time`` and ``count_cols``, which
    are summed. Stored results can therefore be merged incrementally with new events, in any order or batching.
    """

    def aggregate_by_start(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "first_time").agg(
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in count_cols)
        )

    def merge(df: DataFrame, look_back: LookBack) -> DataFrame:
        df = look_back(
            aggregate_by_start(df),
            keys,
            ["first_time"],
            reach=max_before(col("last_time")),
        )
        is_new_run = isnull("reach") | (
            gap_micros("first_time", "reach") > to_micros(max_gap)
        )
        new_run_start = when(is_new_run, col("first_time"))
        df = look_back(df, keys, ["first_time"], run_start=max_before(new_run_start))
        return aggregate_by_start(
            df.withColumn("first_time", coalesce(new_run_start, "run_start"))
        )

    return apply_per_key(
        intervals.select(*keys, "first_time", "last_time", *count_cols), keys, merge
    )
