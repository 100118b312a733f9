"""Activity and revenue by month, day, category and brand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    regexp_count,
    sequence,
    when,
)

from tillroll.functions.measures import MONEY_TYPE, sum_money
from tillroll.functions.times import utc_day, utc_month
from tillroll.operators.dedup import (
    COPIES,
    ONE_SECOND_RULE,
    clean_events,
    counted_with_previous_time,
    drop_null_times,
)
from tillroll.operators.enrich import deduplicate_and_enrich
from tillroll.operators.items import unique_items
from tillroll.operators.ranking import top_n_per_key
from tillroll.schemas import PURCHASE


def filter_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events. Safe to apply before deduplication, since ``event_type`` is part of the dedup key."""
    return events.filter(col("event_type") == PURCHASE)


def monthly_type_shares(events: DataFrame) -> DataFrame:
    """Return each event type's count and ``share`` of the deduplicated events per month."""
    counts = (
        clean_events(events)
        .groupBy(utc_month("event_time").alias("event_month"), "event_type")
        .agg(count("*").alias("event_count"))
    )
    month_total = F.sum("event_count").over(Window.partitionBy("event_month"))
    return counts.withColumn("share", col("event_count") / month_total)


def revenue_by_day(events: DataFrame) -> DataFrame:
    """Return deduplicated purchases, buyers and revenue per day, plus ``raw_revenue``, which includes duplicates."""
    is_not_duplicate = ONE_SECOND_RULE.is_new
    daily_totals = (
        counted_with_previous_time(drop_null_times(filter_purchases(events)))
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            count_if(is_not_duplicate).alias("purchases"),
            count_distinct(when(is_not_duplicate, col("user_id"))).alias("buyers"),
            sum_money(when(is_not_duplicate, col("price"))).alias("revenue"),
            sum_money(col("price") * col(COPIES)).alias("raw_revenue"),
        )
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of event volume.
    return daily_totals.withColumn(
        "running_revenue",
        F.sum("revenue").over(Window.orderBy("event_day")).cast(MONEY_TYPE),
    )


def revenue_by_category_path(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up deduplicated purchases to every level of the category hierarchy: ``a.b`` also counts toward ``a``.

    Purchases without a category code are grouped into one row with a null path and depth 0.
    """
    buyer_totals = (
        deduplicate_and_enrich(drop_null_times(filter_purchases(events)), catalog)
        .groupBy("category_code", "user_id")
        .agg(count("*").alias("purchases"), F.sum("price").alias("revenue"))
    )
    depths = sequence(lit(1), regexp_count("category_code", lit(r"\.")) + 1)
    path = call_function(
        "substring_index", col("category_code"), lit("."), col("depth")
    )
    return (
        buyer_totals.withColumn("depth", explode(coalesce(depths, array(lit(0)))))
        .groupBy(path.alias("category_path"), "depth")
        .agg(
            F.sum("purchases").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_money("revenue").alias("revenue"),
        )
    )


def best_brands(events: DataFrame, catalog: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` brands per month, ranked by revenue from deduplicated purchases."""
    brand_totals = (
        clean_events(filter_purchases(events))
        .groupBy(utc_month("event_time").alias("event_month"), "product_id")
        .agg(count("*").alias("purchases"), F.sum("price").alias("revenue"))
        .join(unique_items(catalog).filter(isnotnull("brand")), "product_id")
        .groupBy("event_month", "brand")
        .agg(
            F.sum("purchases").alias("purchases"), sum_money("revenue").alias("revenue")
        )
    )
    ranked = top_n_per_key(
        brand_totals,
        ["event_month"],
        [desc("revenue"), asc("brand")],
        top_n,
        "brand_rank",
    )
    return ranked.select("event_month", "brand_rank", "brand", "purchases", "revenue")
