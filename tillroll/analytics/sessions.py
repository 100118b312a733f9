"""Session-level analytics: summaries, the purchase funnel and cart outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    size,
    some,
    when,
)

from tillroll.functions.measures import sum_money
from tillroll.operators.dedup import summarize_clean_events
from tillroll.operators.items import unique_items
from tillroll.operators.ordered import LookBack, max_before, look_back_whole
from tillroll.schemas import CART, PURCHASE, REMOVAL, VIEW

_TYPE_COUNTS = {
    "view_count": VIEW,
    "cart_count": CART,
    "removal_count": REMOVAL,
    "purchase_count": PURCHASE,
}


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _count_distinct_in_small_group(column: str) -> Column:
    return size(collect_set(column)).cast("bigint")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events per session: time range, revenue, and user, product and event counts."""

    def aggregate_sessions(df: DataFrame, look_back: LookBack) -> DataFrame:
        # Two distinct counts would shuffle every row three more times. Only skewed sessions need that.
        count_distinct = (
            _count_distinct_in_small_group
            if look_back is look_back_whole
            else F.count_distinct
        )
        return df.groupBy("user_session").agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("product_id").alias("product_count"),
            count("*").alias("event_count"),
            *(
                count_if(_is_event_type(event_type)).alias(name)
                for name, event_type in _TYPE_COUNTS.items()
            ),
            sum_money(when(_is_event_type(PURCHASE), col("price"))).alias("revenue"),
        )

    return summarize_clean_events(
        events.filter(isnotnull("user_session")), ["user_session"], aggregate_sessions
    )


def purchase_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the (session, product) pairs that reach each step of the view, cart, purchase funnel, per category.

    A step qualifies if it occurs at or after the first qualifying event of the previous step.
    """
    group_keys = ["user_session", "product_id"]
    steps = {"viewed": VIEW, "carted": CART, "purchased": PURCHASE}

    def flag_funnel_steps(df: DataFrame, look_back: LookBack) -> DataFrame:
        df = df.groupBy(*group_keys, "event_time").agg(
            *(
                F.max(_is_event_type(event_type)).alias(step)
                for step, event_type in steps.items()
            )
        )
        for previous_step, step in (("viewed", "carted"), ("carted", "purchased")):
            df = look_back(
                df, group_keys, ["event_time"], reached=max_before(col(previous_step))
            )
            df = df.withColumn(
                step, col(step) & greatest(previous_step, "reached")
            ).drop("reached")
        return df.groupBy(*group_keys).agg(*(F.max(step).alias(step) for step in steps))

    funnel_events = events.dropna(subset=group_keys).filter(
        col("event_type").isin(*steps.values())
    )
    return (
        summarize_clean_events(funnel_events, group_keys, flag_funnel_steps)
        .filter("viewed")
        .groupBy("product_id")
        .agg(*(count_if(step).alias(step) for step in steps))
        .join(unique_items(catalog), "product_id", "left")
        .groupBy("category_id")
        .agg(*(F.sum(step).alias(step) for step in steps))
        .withColumn("conversion", col("purchased") / col("viewed"))
    )


def cart_outcomes(events: DataFrame) -> DataFrame:
    """Count the sessions that added each product to the cart, by outcome, and sum the ``abandoned_value``.

    The outcome is ``purchased`` if a purchase occurs at or after the first cart event, else ``removed`` if a
    removal occurs at or after the last cart event, else ``abandoned``, valued at the lowest cart price.
    """
    group_keys = ["user_session", "product_id"]

    def when_type(event_type: str, column: str = "event_time") -> Column:
        return when(_is_event_type(event_type), col(column))

    def classify_outcomes(df: DataFrame, _look_back: LookBack) -> DataFrame:
        outcome = (
            when(F.max(when_type(PURCHASE)) >= F.min(when_type(CART)), "purchased")
            .when(F.max(when_type(REMOVAL)) >= F.max(when_type(CART)), "removed")
            .when(some(_is_event_type(CART)), "abandoned")
        )
        return df.groupBy(*group_keys).agg(
            outcome.alias("outcome"), F.min(when_type(CART, "price")).alias("price")
        )

    cart_activity = events.dropna(subset=group_keys).filter(
        col("event_type").isin(CART, REMOVAL, PURCHASE)
    )
    return (
        summarize_clean_events(cart_activity, group_keys, classify_outcomes)
        .filter(isnotnull("outcome"))
        .groupBy("product_id")
        .agg(
            count("*").alias("carted"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in ("purchased", "removed", "abandoned")
            ),
            sum_money(when(col("outcome") == "abandoned", col("price"))).alias(
                "abandoned_value"
            ),
        )
    )
