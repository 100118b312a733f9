"""Streaming deduplication and sessionization. Both track runs of closely spaced events that late rows can extend.

Spark's session windows need an event-time watermark, and a single future-dated row would advance it
past rows that are still valid. Runs are therefore stored in the output table, partitioned by end date.
A row can only affect runs with the same key that end after it or just before it, so each batch reads
those from the last day or two and appends the changes, regardless of table size or run length.
No output is buffered: after each batch, the table reflects all rows processed so far.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import add_duration, utc_day
from tillroll.operators.changes import KeyFilter, diff_rows
from tillroll.operators.dedup import ONE_SECOND_RULE, DedupRule
from tillroll.operators.runs import events_to_intervals, merge_intervals
from tillroll.schemas import PURCHASE
from tillroll.scratch import materialize
from tillroll.sinks.warehouse import Warehouse
from tillroll.streaming.feed import (
    MAX_DELAY,
    StreamOptions,
    start_foreach_batch,
    is_on_time,
)

VISIT_TIMEOUT = timedelta(minutes=30)
LAST_DAY = "last_day"
SET_ASIDE = "_set_aside"


@dataclass(frozen=True)
class _RunTable:
    """A warehouse table of event runs. ``start`` names the column that holds each run's start time."""

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    max_gap: timedelta
    counts: Sequence[str]
    start: str = "first_time"

    def ensure(self, intervals_df: DataFrame) -> None:
        self.warehouse.ensure(self.name, self._as_stored(intervals_df), LAST_DAY)

    def add(self, intervals_df: DataFrame, batch_name: str) -> None:
        """Merge a batch of intervals. The batch name is committed with its rows, so replays are idempotent."""
        self.warehouse.recover(self.name)
        if self.warehouse.has_batch(self.name, batch_name):
            return
        new_df = materialize(self._as_stored(intervals_df))
        cutoff_micros = new_df.agg(
            unix_micros(add_duration(F.min(self.start), -self.max_gap))
        ).first()[0]
        if cutoff_micros is None:
            return
        cutoff_time = timestamp_micros(lit(cutoff_micros))
        is_recent = (col(LAST_DAY) >= utc_day(cutoff_time)) & (
            col("last_time") >= cutoff_time
        )
        key_filter = KeyFilter(new_df.select(*self.keys))
        existing_df = materialize(
            self.warehouse.read(
                self.name, lambda runs_df: key_filter(runs_df.filter(is_recent))
            )
        )
        combined_df = existing_df.unionByName(new_df).withColumnRenamed(
            self.start, "first_time"
        )
        merged_df = self._as_stored(
            merge_intervals(combined_df, self.keys, self.max_gap, self.counts)
        )
        self.warehouse.defer_changes(
            self.name, diff_rows(existing_df, merged_df), batch_name
        )

    def _as_stored(self, runs_df: DataFrame) -> DataFrame:
        return runs_df.select(
            *self.keys,
            col("first_time").alias(self.start),
            "last_time",
            *(col(name).cast("bigint") for name in self.counts),
            utc_day("last_time").alias(LAST_DAY),
        )


def start_deduplication(
    feed: DataFrame,
    options: StreamOptions,
    warehouse: Warehouse,
    table: str,
    rule: DedupRule = ONE_SECOND_RULE,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Maintain the feed's deduplicated events in ``table``, regardless of arrival order.

    Each retained event includes the ``last_time`` and ``row_count`` of its run of duplicates. Rows with a null
    timestamp or a delay over ``max_delay`` go to ``<table>_set_aside`` and are excluded from deduplication.
    """

    def to_intervals(df: DataFrame) -> DataFrame:
        return events_to_intervals(
            df.filter(is_on_time(max_delay)), rule.time
        ).withColumn("row_count", lit(1))

    dedup_table = _RunTable(
        warehouse, table, rule.keys, rule.tolerance, ["row_count"], start=rule.time
    )
    dedup_table.ensure(to_intervals(feed))
    warehouse.ensure_batched(rejected_table := table + SET_ASIDE, feed)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse.append_batch(
            rejected_table, batch_df.filter(~is_on_time(max_delay)), batch_name
        )
        dedup_table.add(to_intervals(batch_df), batch_name)

    return start_foreach_batch(feed, options, process_batch)


def start_visits(
    feed: DataFrame,
    options: StreamOptions,
    warehouse: Warehouse,
    table: str,
    max_gap: timedelta = VISIT_TIMEOUT,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Sessionize each user's events into visits in ``table``, splitting on inactivity longer than ``max_gap``."""

    def to_intervals(df: DataFrame) -> DataFrame:
        intervals_df = events_to_intervals(
            df.filter(is_on_time(max_delay) & isnotnull("user_id"))
        )
        is_purchase = col("event_type").eqNullSafe(PURCHASE)
        return intervals_df.withColumns(
            {"event_rows": lit(1), "purchase_rows": is_purchase.cast("int")}
        )

    visits_table = _RunTable(
        warehouse, table, ["user_id"], max_gap, ["event_rows", "purchase_rows"]
    )
    visits_table.ensure(to_intervals(feed))
    return start_foreach_batch(
        feed,
        options,
        lambda df, batch_name: visits_table.add(to_intervals(df), batch_name),
    )
