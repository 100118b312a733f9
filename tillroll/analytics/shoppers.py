"""User-level analytics: spend, cohort retention and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from tillroll.analytics.sales import filter_purchases
from tillroll.functions.measures import sum_money
from tillroll.functions.times import to_micros, utc_day, utc_week
from tillroll.operators.dedup import (
    ONE_SECOND_RULE,
    clean_events,
    summarize_clean_events,
)
from tillroll.operators.graph import connected_components
from tillroll.operators.lookup import lookup
from tillroll.operators.ordered import LookBack, value_ranks
from tillroll.scratch import materialize


def get_last_active_day(events: DataFrame) -> int | None:
    """Return the day of the latest deduplicated event, in days since the Unix epoch.

    Only the most recent events are deduplicated. The lookback window grows until it contains a non-duplicate
    event, which takes more than one iteration only if the log ends with nothing but a long chain of duplicates.
    """
    latest_micros = events.agg(unix_micros(F.max("event_time"))).first()[0]
    day = None
    lookback_micros = to_micros(timedelta(hours=1))
    while day is None and latest_micros is not None:
        start = latest_micros - lookback_micros
        recent_events = events.filter(
            col("event_time")
            >= timestamp_micros(lit(start - to_micros(ONE_SECOND_RULE.tolerance)))
        )
        deduplicated = clean_events(recent_events).filter(
            unix_micros("event_time") >= start
        )
        day = deduplicated.agg(unix_date(utc_day(F.max("event_time")))).first()[0]
        lookback_micros *= 32
    return day


def buyer_profiles(events: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``purchase_days`` and ``spend`` per buyer from deduplicated purchases.

    Recency is relative to the latest deduplicated event across all users.
    """
    reference_day = lit(get_last_active_day(events)).cast("int")
    event_day = unix_date(utc_day("event_time"))

    def build_profiles(purchases: DataFrame, _look_back: LookBack) -> DataFrame:
        return purchases.groupBy("user_id").agg(
            (reference_day - F.max(event_day)).alias("recency_days"),
            count_distinct(event_day).alias("purchase_days"),
            sum_money("price").alias("spend"),
        )

    return summarize_clean_events(
        filter_purchases(events).filter(isnotnull("user_id")),
        ["user_id"],
        build_profiles,
    )


def rank_buyers_by_spend(events: DataFrame) -> DataFrame:
    """Return :func:`buyer_profiles` with each buyer's global ``spend_rank``; ties share a rank."""
    buyers = materialize(buyer_profiles(events))
    return lookup(
        buyers, materialize(value_ranks(buyers, "spend", "spend_rank")), ["spend"]
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users and retention per cohort, where a cohort is the week a user was first seen."""

    def assign_cohorts(df: DataFrame, _look_back: LookBack) -> DataFrame:
        # A user has at most one row per calendar week here, so a plain window is safe from skew.
        active_weeks = df.select(
            "user_id", utc_week("event_time").alias("week")
        ).distinct()
        return active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )

    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        summarize_clean_events(
            events.filter(isnotnull("user_id")), ["user_id"], assign_cohorts
        )
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def group_linked_users(events: DataFrame) -> DataFrame:
    """Group users connected by shared sessions, returning each user's ``group_id`` (minimum id) and ``group_size``.

    Users are linked to the minimum user id of the session rather than pairwise, so a session with ``n``
    users produces ``n`` edges.
    """
    user_sessions = materialize(
        events.filter(isnotnull("user_id")).select("user_id", "user_session").distinct()
    )
    shared_sessions = materialize(
        user_sessions.filter(isnotnull("user_session"))
        .groupBy("user_session")
        .agg(F.min("user_id").alias("target"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = lookup(user_sessions, shared_sessions, ["user_session"]).select(
        col("user_id").alias("source"), "target"
    )
    labels = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = labels.groupBy("label").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(lookup(labels, groups, ["label"]), "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
