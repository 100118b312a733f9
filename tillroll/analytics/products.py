"""Product analytics: price history, co-purchases and navigation paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.analytics.sales import filter_purchases
from tillroll.operators.cooccurrence import top_cooccurring_items
from tillroll.operators.graph import page_rank
from tillroll.operators.ordered import LookBack, max_before, apply_per_key, previous
from tillroll.schemas import VIEW
from tillroll.scratch import materialize


def product_price_history(events_df: DataFrame) -> DataFrame:
    """Return one row per product and period of constant price, including the previous price.

    If a product has several prices at the same timestamp, the lowest is used.
    """
    partition_keys = ["product_id"]
    event_time = col("event_time")
    price = col("price")

    def build_price_periods(df: DataFrame, look_back: LookBack) -> DataFrame:
        df = df.groupBy(*partition_keys, event_time).agg(F.min(price).alias("price"))
        df = look_back(df, partition_keys, ["event_time"], price_before=previous(price))
        price_changed = ~price.eqNullSafe(col("price_before"))
        df = look_back(
            df,
            partition_keys,
            ["event_time"],
            last_change=max_before(when(price_changed, event_time)),
        )
        return df.groupBy(
            *partition_keys,
            when(price_changed, event_time)
            .otherwise(col("last_change"))
            .alias("first_time")
        ).agg(
            F.max(event_time).alias("last_time"),
            F.min(price).alias("price"),
            F.min(when(price_changed, col("price_before"))).alias("previous_price"),
        )

    return apply_per_key(
        events_df.select(*partition_keys, event_time, price).dropna(),
        partition_keys,
        build_price_periods,
    )


def frequently_bought_together(events_df: DataFrame, top_n: int) -> DataFrame:
    """For each product, return the ``top_n`` other products most often purchased in the same session.

    ``confidence`` is the fraction of the product's baskets that also contain the other product.
    """
    purchases_df = filter_purchases(events_df).select(
        col("user_session").alias("basket"), col("product_id").alias("item")
    )
    basket_items_df = materialize(purchases_df.dropna().distinct())
    return (
        top_cooccurring_items(basket_items_df, top_n)
        .join(basket_items_df.groupBy("item").count(), "item")
        .select(
            col("item").alias("product_id"),
            col("rank").alias("partner_rank"),
            col("other").alias("other_product_id"),
            col("shared").alias("shared_baskets"),
            (col("shared") / col("count")).alias("confidence"),
        )
    )


def count_product_transitions(events_df: DataFrame, partition_key: str) -> DataFrame:
    """Count how often (``weight``) product ``target`` directly follows ``source`` within a session or user.

    Rows are ordered by event time, then by product ID. Exact duplicates do not affect the result.
    """
    order_columns = ["event_time", "product_id"]

    def with_previous_product(df: DataFrame, look_back: LookBack) -> DataFrame:
        return look_back(
            df.distinct(),
            [partition_key],
            order_columns,
            source=previous(col("product_id")),
        )

    return (
        apply_per_key(
            events_df.select(partition_key, *order_columns).dropna(),
            [partition_key],
            with_previous_product,
        )
        .filter(col("source") != col("product_id"))
        .groupBy("source", col("product_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def product_page_rank(events_df: DataFrame) -> DataFrame:
    """Compute each product's PageRank ``score`` in the graph of consecutive views within sessions."""
    edges_df = count_product_transitions(
        events_df.filter(col("event_type") == VIEW), "user_session"
    )
    return page_rank(edges_df).withColumnRenamed("node", "product_id")
