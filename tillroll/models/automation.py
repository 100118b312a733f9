"""Bot detection: score users on automated behaviour to find crawlers and stuck clients."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillroll.functions.times import gap_seconds, utc_day, utc_hour
from tillroll.operators.dedup import ONE_SECOND_RULE
from tillroll.operators.ordered import LookBack, apply_per_key, previous
from tillroll.schemas import EVENT_COLUMNS
from tillroll.scratch import materialize

RAPID_EVENT_GAP = timedelta(seconds=2)
INACTIVITY_GAP = timedelta(minutes=30)
SMOOTHING_COUNT = 25  # Pseudo-count of human-like rows, so that users with few events are not flagged.
FLAG_THRESHOLD = 0.5

# (low, high) per signal: values up to low count as human, and values from high count as automated.
SIGNAL_RANGES = {
    "repeat_share": (0.25, 0.75),
    "rapid_share": (0.25, 0.75),
    "regularity": (0.4, 0.9),
    "busiest_day_hours": (8, 20),
    "longest_session_hours": (24, 168),
}


def score_users(events: DataFrame) -> DataFrame:
    """Compute automation signals and a ``score`` from 0 to 1 for each user with timestamped events.

    - ``repeat_share``: fraction of rows removed by deduplication.
    - ``rapid_share``: fraction of gaps between distinct timestamps that are at most two seconds.
    - ``regularity``: uniformity of the gaps between timestamps; near 1 for a timer, 0 for a person.
    - ``busiest_day_hours``: maximum number of active hours in one UTC day.
    - ``longest_session_hours``: maximum number of active hours in one session.

    One strong signal is enough for a high score, and weak signals accumulate. ``main_sign`` names the
    strongest signal. Users with a score of at least 0.5 are flagged as ``automated``.
    """
    valid_events = events.select(*EVENT_COLUMNS).dropna(
        subset=["user_id", "event_time"]
    )
    # Materialize first, so that the tasks holding the events do not also hold both sides of the join.
    user_signals = materialize(
        apply_per_key(valid_events, ["user_id"], _timing_signals)
    ).join(_active_hours_signals(valid_events), "user_id")

    strengths = {
        name: _min_max_scale(col(name), low, high)
        for name, (low, high) in SIGNAL_RANGES.items()
    }
    human_score = lit(1.0)
    for strength in strengths.values():
        human_score *= 1 - strength
    strongest_signal = greatest(
        *(
            struct(s.alias("strength"), lit(name).alias("name"))
            for name, s in strengths.items()
        )
    )
    return user_signals.select(
        "user_id",
        "event_rows",
        *SIGNAL_RANGES,
        F.round(1 - human_score, 4).alias("score"),
        when(strongest_signal["strength"] > 0, strongest_signal["name"]).alias(
            "main_sign"
        ),
    ).withColumn("automated", col("score") >= FLAG_THRESHOLD)


def _min_max_scale(value: Column, low: float, high: float) -> Column:
    return least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))


def _timing_signals(rows: DataFrame, look_back: LookBack) -> DataFrame:
    event_time = col("event_time")
    rows = rows.groupBy(*EVENT_COLUMNS).count()
    rows = look_back(
        rows,
        ONE_SECOND_RULE.keys,
        ["event_time"],
        **{ONE_SECOND_RULE.previous_time: previous(event_time)},
    )
    timestamp_counts = rows.groupBy("user_id", event_time).agg(
        F.sum("count").alias("rows"), count_if(ONE_SECOND_RULE.is_new).alias("kept")
    )
    timestamp_counts = look_back(
        timestamp_counts, ["user_id"], ["event_time"], step_before=previous(event_time)
    )

    gap = gap_seconds(event_time, "step_before")
    active_gap = when(gap <= INACTIVITY_GAP.total_seconds(), gap)
    regularity = greatest(1 - stddev_pop(active_gap) / avg(active_gap), lit(0.0))

    def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
        return F.round(numerator / (denominator + SMOOTHING_COUNT), 4)

    return timestamp_counts.groupBy("user_id").agg(
        F.sum("rows").alias("event_rows"),
        smoothed_ratio(F.sum("rows") - F.sum("kept"), F.sum("rows")).alias(
            "repeat_share"
        ),
        smoothed_ratio(
            count_if(gap <= RAPID_EVENT_GAP.total_seconds()), count(gap)
        ).alias("rapid_share"),
        smoothed_ratio(regularity * count(active_gap), count(active_gap)).alias(
            "regularity"
        ),
    )


def _active_hours_signals(events: DataFrame) -> DataFrame:
    """Count active hours rather than elapsed time, so that one bad timestamp cannot inflate a session's length."""
    active_hours = events.select(
        "user_id", "user_session", utc_hour("event_time").alias("hour")
    ).distinct()
    hours_per_day = active_hours.groupBy("user_id", utc_day("hour").alias("day")).agg(
        count_distinct("hour").alias("busiest_day_hours")
    )
    hours_per_session = active_hours.groupBy("user_id", "user_session").agg(
        count("user_session").alias("longest_session_hours")
    )
    return (
        hours_per_day.unionByName(hours_per_session, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("busiest_day_hours", "longest_session_hours")
            )
        )
    )
