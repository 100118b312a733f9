"""Business reports and models over the monthly events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.analytics import products, sales, sessions, shoppers
from tillroll.models.automation import score_users
from tillroll.models.categories import predict_categories
from tillroll.models.purchase import score_sessions
from tillroll.models.recommend import recommend
from tillroll.models.segments import segment_buyers
from tillroll.queries.inputs import TRAINING_END
from tillroll.sources.dataset import ShopData


def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly shares of views, cart actions and purchases."""
    return sales.monthly_type_shares(ShopData(spark, data_dir).events())


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchases, buyers and revenue, and the impact of duplicates on revenue."""
    return sales.revenue_by_day(ShopData(spark, data_dir).events())


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and revenue at every level of the category hierarchy."""
    data = ShopData(spark, data_dir)
    return sales.revenue_by_category_path(data.events(), data.catalog())


def top_brands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue for each month."""
    data = ShopData(spark, data_dir)
    return sales.best_brands(data.events(), data.catalog(), 10)


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, users, products, actions and revenue."""
    return sessions.summarize_sessions(ShopData(spark, data_dir).events())


def purchase_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-session product conversion funnel (view, cart, purchase) for each category."""
    data = ShopData(spark, data_dir)
    return sessions.purchase_funnel(data.events(), data.catalog())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product counts of purchased, removed and abandoned cart items, and the abandoned value."""
    return sessions.cart_outcomes(ShopData(spark, data_dir).events())


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM), and their rank by spend."""
    return shoppers.rank_buyers_by_spend(ShopData(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention rates for each weekly cohort of new users."""
    return shoppers.weekly_retention(ShopData(spark, data_dir).events())


def link_users_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs into customers when shared sessions link them directly or transitively."""
    return shoppers.group_linked_users(ShopData(spark, data_dir).events())


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from its event prices."""
    return products.product_price_history(ShopData(spark, data_dir).events())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often co-purchased in the same session."""
    return products.frequently_bought_together(ShopData(spark, data_dir).events(), 5)


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the shopper navigation graph."""
    return products.product_page_rank(ShopData(spark, data_dir).events())


def impute_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and a holdout set (product IDs divisible by five)."""
    data = ShopData(spark, data_dir)
    return predict_categories(
        data.events(), data.catalog(), held_out=col("product_id") % 5 == 0
    ).rows


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(ShopData(spark, data_dir).events(), 5)


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sessions before ``TRAINING_END`` and predict the purchase probability of later sessions."""
    return score_sessions(ShopData(spark, data_dir).events(), TRAINING_END).rows


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, based on all users' interactions before ``TRAINING_END``."""
    return recommend(ShopData(spark, data_dir).events(), TRAINING_END, 10).rows


def detect_automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's automation signals and score, to detect crawlers and stuck clients."""
    return score_users(ShopData(spark, data_dir).events())
