"""Deduplicate events that share a key and occur within a time tolerance.

Rows are ordered by time within each key, nulls last, and each is compared with the previous row,
whether or not that row is kept. A chain of duplicates therefore collapses to its first row, and a gap
equal to the tolerance counts as a duplicate. The first null timestamp after a non-null one is dropped,
while other null timestamps are kept.

Non-hot keys need one shuffle and one sort. Rows of a hot key, such as those from a stuck client, are
pre-aggregated before the shuffle and then compared in time-ordered blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    unix_date,
    unix_micros,
)

from tillroll.functions.times import gap_micros, to_micros, add_duration, utc_day
from tillroll.operators.lookup import lookup
from tillroll.operators.ordered import (
    Step,
    look_back_in_blocks,
    look_back_whole,
    previous,
)
from tillroll.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    repartition_by_row_count,
    repeat_rows,
    split_by_key_size,
)
from tillroll.schemas import EVENT_KEY
from tillroll.scratch import materialize

COPIES = "_copies"

_MAX_TIME_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class DedupRule:
    """Defines a duplicate: equal ``keys`` and a ``time`` at most ``tolerance`` after the previous row.

    All other columns are passed through. They break timestamp ties, ascending with nulls last,
    so the choice of row to keep is deterministic.
    """

    keys: tuple[str, ...] = EVENT_KEY
    time: str = "event_time"
    tolerance: timedelta = timedelta(seconds=1)

    def __post_init__(self):
        if not self.keys or self.tolerance < timedelta(0):
            raise ValueError(
                "a repeat rule needs a key and a tolerance of zero or more"
            )

    @property
    def previous_time(self) -> str:
        return f"prev_{self.time}"

    @property
    def gap(self) -> Column:
        """Microseconds since the previous row."""
        return gap_micros(self.time, self.previous_time)

    @property
    def is_new(self) -> Column:
        """True for rows to keep. Like :attr:`is_repeat`, null when a null timestamp follows a non-null one."""
        return col(self.previous_time).isNull() | (self.gap > to_micros(self.tolerance))

    @property
    def is_repeat(self) -> Column:
        return col(self.previous_time).isNotNull() & (
            self.gap <= to_micros(self.tolerance)
        )


ONE_SECOND_RULE = DedupRule()


def with_previous_time(
    events: DataFrame,
    rule: DedupRule = ONE_SECOND_RULE,
    hot_keys: HotKeys | None = None,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Add the timestamp of the previous row with the same key as column ``rule.previous_time``.

    Pass ``hot_keys`` if already known, even from a larger table; otherwise ``events`` is sampled.

    ``clustered`` range-partitions by key, at the cost of one extra scan of ``events``. This co-locates each
    session's rows, so the shuffle data and any output files compress much better.
    """
    hot_keys = find_hot_keys(events, rule.keys) if hot_keys is None else hot_keys

    def maybe_repartition(df: DataFrame) -> DataFrame:
        return (
            repartition_by_row_count(df, rule.keys, hot_keys.row_count, by_range=True)
            if clustered
            else df
        )

    return split_by_key_size(
        events,
        hot_keys,
        ordinary=lambda df: _compare_in_window(maybe_repartition(df), rule),
        hot=lambda df: repeat_rows(_compare_in_blocks(df, rule), COPIES),
    )


def counted_with_previous_time(
    events: DataFrame,
    rule: DedupRule = ONE_SECOND_RULE,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`with_previous_time`, for count-only reports: each row represents ``COPIES`` input rows."""
    return split_by_key_size(
        events,
        find_hot_keys(events, rule.keys) if hot_keys is None else hot_keys,
        ordinary=lambda df: _compare_in_window(df, rule).withColumn(
            COPIES, lit(1).cast("bigint")
        ),
        hot=lambda df: _compare_in_blocks(df, rule),
    )


def deduplicate(
    events: DataFrame,
    rule: DedupRule = ONE_SECOND_RULE,
    hot_keys: HotKeys | None = None,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Drop duplicate events, keeping all columns. Prefer ``clustered`` if the result will be written out."""
    return _drop_duplicates(
        with_previous_time(events, rule, hot_keys, clustered=clustered), rule
    )


def deduplicate_by(
    events: DataFrame,
    partition_keys: Sequence[str],
    rule: DedupRule = ONE_SECOND_RULE,
    row_count: int = 0,
) -> DataFrame:
    """Like :func:`deduplicate`, with a shuffle on ``partition_keys`` that a later join or aggregation can reuse.

    ``partition_keys`` must depend only on the rule's keys and have no hot values in ``events``. An estimated
    ``row_count`` bounds the partition size.
    """
    extended_rule = replace(
        rule, keys=tuple(dict.fromkeys([*partition_keys, *rule.keys]))
    )
    return _drop_duplicates(
        _compare_in_window(
            repartition_by_row_count(events, partition_keys, row_count), extended_rule
        ),
        rule,
    )


def deduplicate_by_day(
    events: DataFrame,
    rule: DedupRule = ONE_SECOND_RULE,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`deduplicate`, but drop null timestamps and leave only a few UTC days in each partition.

    A row within the tolerance before midnight is also replicated to the next day, for comparison only.
    """
    timestamped = drop_null_times(events, rule)
    hot_keys = find_hot_keys(timestamped, rule.keys) if hot_keys is None else hot_keys
    event_day, last_day = (
        unix_date(utc_day(ts))
        for ts in (rule.time, add_duration(rule.time, rule.tolerance))
    )
    daily_rule = replace(rule, keys=("_day", *rule.keys))

    def deduplicate_within_days(df: DataFrame) -> DataFrame:
        df = df.withColumn("_day", explode(sequence(event_day, last_day)))
        df = repartition_by_row_count(
            df, daily_rule.keys, hot_keys.row_count, by_range=True
        )
        return (
            deduplicate(df, daily_rule, NO_HOT_KEYS)
            .filter(col("_day") == event_day)
            .drop("_day")
        )

    def deduplicate_in_blocks(df: DataFrame) -> DataFrame:
        return repartition_by_day(
            _drop_duplicates(_compare_in_blocks(df, rule), rule).drop(COPIES), rule
        )

    return split_by_key_size(
        timestamped,
        hot_keys,
        ordinary=deduplicate_within_days,
        hot=deduplicate_in_blocks,
    )


def repartition_by_day(
    events: DataFrame, rule: DedupRule = ONE_SECOND_RULE
) -> DataFrame:
    """Rebalance so each partition holds only a few UTC days. A large day is still split across partitions."""
    return (
        events.withColumn("_day", utc_day(rule.time))
        .hint("rebalance", "_day")
        .drop("_day")
    )


def drop_null_times(events: DataFrame, rule: DedupRule = ONE_SECOND_RULE) -> DataFrame:
    return events.filter(isnotnull(rule.time))


def clean_events(
    events: DataFrame, rule: DedupRule = ONE_SECOND_RULE, *, clustered: bool = False
) -> DataFrame:
    """Prepare events for analysis by dropping null timestamps and duplicates."""
    return deduplicate(drop_null_times(events, rule), rule, clustered=clustered)


def summarize_clean_events(
    events: DataFrame,
    group_keys: Sequence[str],
    step: Step,
    rule: DedupRule = ONE_SECOND_RULE,
) -> DataFrame:
    """Apply ``step(df, look_back)`` to the cleaned events, grouped by ``group_keys``, a subset of the rule's keys.

    Equivalent to ``apply_per_key(clean_events(events), group_keys, step)``, but deduplication and
    aggregation share one shuffle.
    """
    timestamped = drop_null_times(events, rule)
    hot_keys = find_hot_keys(timestamped, group_keys)
    return split_by_key_size(
        timestamped,
        hot_keys,
        ordinary=lambda df: step(
            deduplicate_by(df, group_keys, rule, hot_keys.row_count), look_back_whole
        ),
        hot=lambda df: step(
            _drop_duplicates(_compare_in_blocks(df, rule), rule).drop(COPIES),
            look_back_in_blocks,
        ),
    )


def _drop_duplicates(lagged_events: DataFrame, rule: DedupRule) -> DataFrame:
    return lagged_events.filter(rule.is_new).drop(rule.previous_time)


def _payload_columns(events: DataFrame, rule: DedupRule) -> list[str]:
    return [name for name in events.columns if name not in (*rule.keys, rule.time)]


def _compare_in_window(events: DataFrame, rule: DedupRule) -> DataFrame:
    order = [
        asc_nulls_last(name) for name in (rule.time, *_payload_columns(events, rule))
    ]
    window = Window.partitionBy(*rule.keys).orderBy(*order)
    return events.withColumn(rule.previous_time, lag(rule.time).over(window))


def _compare_in_blocks(events: DataFrame, rule: DedupRule) -> DataFrame:
    """Like :func:`_compare_in_window`, with identical output rows collapsed into a ``COPIES`` count.

    Only distinct timestamps are sorted. The first row at a timestamp gets the preceding distinct timestamp
    as its previous time, and every other row at that timestamp gets its own.
    """
    time_col = col(rule.time)
    payload_cols = _payload_columns(events, rule)

    def with_previous_timestamp(timestamps: DataFrame) -> DataFrame:
        sortable = timestamps.withColumn(
            "_order", coalesce(unix_micros(time_col), lit(_MAX_TIME_SENTINEL))
        )
        return look_back_in_blocks(
            sortable, rule.keys, ["_order"], _instant_before=previous(time_col)
        )

    event_counts = events.groupBy(*events.columns).agg(count("*").alias("_rows"))
    if payload_cols:
        event_counts = materialize(event_counts)
        join_key = struct(*rule.keys, time_col).alias("_instant")
        tiebreaker = struct(
            *(field for name in payload_cols for field in (isnull(name), col(name)))
        )
        timestamps = with_previous_timestamp(
            event_counts.groupBy(*rule.keys, time_col).agg(
                F.min(tiebreaker).alias("_first")
            )
        )
        lagged_events = lookup(
            event_counts.select("*", join_key),
            timestamps.select(join_key, "_first", "_instant_before"),
            ["_instant"],
        )
        first_row_count = (tiebreaker == col("_first")).cast("bigint")
    else:
        lagged_events = with_previous_timestamp(event_counts)
        first_row_count = lit(1).cast("bigint")

    previous_time_counts = array(
        struct(
            col("_instant_before").alias(rule.previous_time),
            first_row_count.alias(COPIES),
        ),
        struct(
            time_col.alias(rule.previous_time),
            (col("_rows") - first_row_count).alias(COPIES),
        ),
    )
    return lagged_events.select(*events.columns, inline(previous_time_counts)).filter(
        col(COPIES) > 0
    )
