"""Queries for detecting, auditing and diagnosing duplicate events."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.frames import union_with_source
from tillroll.operators.dedup import deduplicate
from tillroll.operators.items import unique_items
from tillroll.operators.skew import find_hot_keys
from tillroll.quality import duplicate_audit, duplicate_causes
from tillroll.quality.row_counts import row_count_reduction
from tillroll.schemas import EVENT_COLUMNS, EVENT_KEY
from tillroll.scratch import materialize
from tillroll.sources.dataset import ShopData

SWEEP_TOLERANCES_SECONDS = (0, 1, 2, 5, 10, 60)

_TIME, *_KEY_COLUMNS = EVENT_COLUMNS


def dedup_within_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates (within one second) from the monthly events, without writing a table."""
    return deduplicate(ShopData(spark, data_dir).events())


def dedup_keeping_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, preserving ``received_at``. Among exact duplicates, keep the earliest received."""
    return deduplicate(ShopData(spark, data_dir).arrivals())


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events duplicated across all six columns, with their occurrence counts."""
    return duplicate_audit.exact_groups(
        ShopData(spark, data_dir).events().select(*_KEY_COLUMNS, _TIME)
    )


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of consecutive events with the same key that are at most one second apart."""
    pairs_df = duplicate_audit.near_pairs(ShopData(spark, data_dir).events())
    return pairs_df.select(
        "event_time", "prev_event_time", "event_type", "product_id", "time_diff_seconds"
    )


def previous_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each event with the previous timestamp for its key, the time gap and a new-event flag."""
    return duplicate_audit.with_verdict(ShopData(spark, data_dir).events())


def duplicate_audit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate audit's counts and result before and after deduplication."""
    events_df = ShopData(spark, data_dir).events()
    hot_keys = find_hot_keys(events_df, EVENT_KEY)
    stages = {"before": events_df, "after": deduplicate(events_df, hot_keys=hot_keys)}
    findings = {
        stage: duplicate_audit.findings(df, hot_keys=hot_keys)
        for stage, df in stages.items()
    }
    return union_with_source(
        {
            stage: duplicate_audit.summarize_findings(df)
            for stage, df in findings.items()
        },
        "stage",
    )


def duplicate_violation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest violations of each duplicate check, with total and remaining counts."""
    return duplicate_audit.preview_violations(
        materialize(duplicate_audit.findings(ShopData(spark, data_dir).events()))
    )


def dedup_row_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and catalog row counts before and after deduplication, and the number removed."""
    data = ShopData(spark, data_dir)
    events_df = data.events()
    catalog_df = data.catalog()
    reductions = {
        "events": row_count_reduction(events_df, deduplicate(events_df)),
        "items": row_count_reduction(catalog_df, unique_items(catalog_df)),
    }
    return union_with_source(reductions, "dataset")


def duplicate_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and row count of each burst that deduplication collapses."""
    bursts_df = duplicate_causes.find_duplicate_bursts(
        ShopData(spark, data_dir).events()
    )
    return bursts_df.select(*_KEY_COLUMNS, "first_time", "last_time", "row_count")


def dedup_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that deduplication would retain at tolerances from 0 to 60 seconds."""
    return duplicate_causes.tolerance_sweep(
        ShopData(spark, data_dir).events(), SWEEP_TOLERANCES_SECONDS
    )


def cross_month_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates that deduplicating each monthly table separately would miss."""
    duplicates_df = duplicate_causes.cross_table_duplicates(
        ShopData(spark, data_dir).months()
    )
    return duplicates_df.select("source_table", *EVENT_COLUMNS)


def daily_duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and near duplicates per day and event type, to see when the logging misbehaved."""
    return duplicate_causes.daily_duplicate_stats(ShopData(spark, data_dir).events())


def users_with_most_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by number of events removed during deduplication."""
    return duplicate_causes.most_duplicated_users(
        ShopData(spark, data_dir).events(), 100
    )


def estimate_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost estimate of the share of each monthly table that deduplication would remove."""
    return duplicate_causes.estimated_removed_share(ShopData(spark, data_dir).months())
