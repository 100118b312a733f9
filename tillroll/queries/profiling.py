"""Exact and approximate profiling queries for the event tables and the feed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import sketches
from tillroll.frames import union_with_source
from tillroll.quality import anomalies
from tillroll.quality.profile import arrival_delays, column_profile
from tillroll.schemas import EVENT_COLUMNS
from tillroll.sources.dataset import ShopData

PRICE_PERCENTILES = (1, 25, 50, 75, 99)


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of each monthly table."""
    return column_profile(ShopData(spark, data_dir).months(), EVENT_COLUMNS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's arrival delays and the number of already logged events per arrival day."""
    data = ShopData(spark, data_dir)
    return arrival_delays(data.arrivals(), data.events())


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's row count with the surrounding days to detect missing or duplicate loads."""
    return anomalies.daily_volumes(ShopData(spark, data_dir).events())


def implausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-positive prices and per-product price outliers, with the purchases affected."""
    return anomalies.price_outliers(ShopData(spark, data_dir).events())


def label_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types and brands that differ from a more frequent value only in case or surrounding whitespace."""
    data = ShopData(spark, data_dir)
    tables_by_column = {"event_type": data.events(), "brand": data.catalog()}
    return union_with_source(
        {
            column: anomalies.find_spelling_variants(df, column)
            for column, df in tables_by_column.items()
        },
        "column_name",
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and session counts per day, per month and overall."""
    return sketches.estimate_distinct_visitors(ShopData(spark, data_dir).events())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for each event type, including the tails."""
    return sketches.estimate_price_quantiles(
        ShopData(spark, data_dir).events(), PRICE_PERCENTILES
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products, users and sessions that account for roughly 1% or more of events."""
    return sketches.find_heavy_hitters(
        ShopData(spark, data_dir).events(), ("product_id", "user_id", "user_session")
    )
