"""Audit events for exact duplicates and for near duplicates within the time tolerance."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillroll.functions.measures import total
from tillroll.functions.times import gap_seconds
from tillroll.operators.dedup import (
    COPIES,
    ONE_SECOND_RULE,
    DedupRule,
    counted_with_previous_time,
    with_previous_time,
)
from tillroll.operators.ranking import top_n_per_key
from tillroll.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from tillroll.scratch import materialize

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class DuplicateAudit:
    """Result of a table's duplicate audit. ``examples`` holds the earliest violations of each kind, as JSON."""

    row_count: int
    exact_groups: int
    near_pairs: int
    passed: bool
    examples: tuple[str, ...]


def exact_groups(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their ``count``. The comparison is null-safe."""
    return df.groupBy(*df.columns).count().filter(col("count") > 1)


def near_pairs(events: DataFrame, rule: DedupRule = ONE_SECOND_RULE) -> DataFrame:
    """Return each row that duplicates the previous row, with that row's timestamp and ``time_diff_seconds``."""
    duplicates_df = with_previous_time(events, rule).filter(rule.is_repeat)
    return duplicates_df.withColumn(
        "time_diff_seconds", gap_seconds(rule.time, rule.previous_time)
    )


def with_verdict(events: DataFrame, rule: DedupRule = ONE_SECOND_RULE) -> DataFrame:
    """Add the previous timestamp, ``gap_seconds`` and a ``verdict`` of ``new``, ``repeat`` or ``neither``."""
    return with_previous_time(events, rule).withColumns(
        {
            "gap_seconds": gap_seconds(rule.time, rule.previous_time),
            "verdict": when(rule.is_new, "new")
            .when(rule.is_repeat, "repeat")
            .otherwise("neither"),
        }
    )


def findings(
    events: DataFrame,
    rule: DedupRule = ONE_SECOND_RULE,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Count ``exact`` and ``near`` duplicate violations per candidate ``event`` in a single pass.

    Only duplicates and rows with a null timestamp are candidates. All other rows are aggregated under a
    null event before the second shuffle, so ``rows`` sums to the table's row count.
    """
    columns = [name for name in events.columns if name in (rule.time, *rule.keys)]
    lagged_df = counted_with_previous_time(events.select(*columns), rule, hot_keys)
    has_null_time = isnull(rule.time)
    has_exact_duplicates = (count_if(rule.gap == 0) > 0) | (
        total(when(has_null_time, col(COPIES))) > 1
    )
    return lagged_df.groupBy(
        when(rule.is_repeat | has_null_time, struct(*columns)).alias("event")
    ).agg(
        F.sum(COPIES).alias("rows"),
        has_exact_duplicates.cast("bigint").alias("exact"),
        total(when(rule.is_repeat, col(COPIES))).alias("near"),
    )


def summarize_findings(findings_df: DataFrame) -> DataFrame:
    """Aggregate :func:`findings` into a single summary row. An empty table passes."""
    counts_df = findings_df.agg(
        total("rows").alias("row_count"),
        total("exact").alias("exact_groups"),
        total("near").alias("near_pairs"),
    )
    return counts_df.withColumn(
        "passed", (col("exact_groups") == 0) & (col("near_pairs") == 0)
    )


def preview_violations(findings_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest violations of each kind in materialized :func:`findings`, with a count of the rest."""
    totals_df = (
        _violations(findings_df)
        .groupBy("kind")
        .agg(F.sum("violations").alias("total_violations"))
    )
    remaining_count = greatest(col("total_violations") - limit, lit(0))
    return (
        _earliest_violations(findings_df, limit)
        .join(totals_df, "kind")
        .withColumn("more_violations", remaining_count)
    )


def audit_duplicates(
    events: DataFrame,
    rule: DedupRule = ONE_SECOND_RULE,
    hot_keys: HotKeys | None = None,
) -> DuplicateAudit:
    """Eagerly run the exact and near duplicate checks, collecting only the counts and a few examples.

    Most audited tables are clean, so a table without hot keys is first checked using key hashes, with
    nothing materialized. The full keys are compared only if that finds a violation, which may be a hash
    collision. Pass ``hot_keys`` if they are already known, even if they come from a larger table.
    """
    hot_keys = find_hot_keys(events, rule.keys) if hot_keys is None else hot_keys
    summary = summarize_findings(
        findings(events, rule, hot_keys)
        if hot_keys
        else _findings_by_hash(events, rule)
    ).first()
    if summary.passed:
        return DuplicateAudit(**summary.asDict(), examples=())

    if summary.near_pairs:
        findings_df = materialize(findings(events, rule, hot_keys))
        summary = summarize_findings(findings_df).first()
    else:
        # Exact duplicates with a timestamp would also be near pairs, so only null timestamps need checking.
        findings_df = findings(events.filter(isnull(rule.time)), rule, hot_keys)
    examples = (
        _earliest_violations(findings_df, PREVIEW_ROWS)
        .select(to_json(struct("*")))
        .collect()
    )
    return DuplicateAudit(
        **summary.asDict(), examples=tuple(sorted(row[0] for row in examples))
    )


def _findings_by_hash(events: DataFrame, rule: DedupRule) -> DataFrame:
    """Like :func:`findings`, but shuffle only a hash of the key for timestamped rows. Has no false negatives."""
    null_time_keys = {name: when(isnull(rule.time), col(name)) for name in rule.keys}
    hashed_df = events.withColumn("_hash", xxhash64(*rule.keys)).withColumns(
        null_time_keys
    )
    findings_df = findings(
        hashed_df, replace(rule, keys=("_hash", *rule.keys)), NO_HOT_KEYS
    )
    return findings_df.withColumn("event", col("event").dropFields("_hash"))


def _violations(findings_df: DataFrame) -> DataFrame:
    return findings_df.unpivot("event", ["exact", "near"], "kind", "violations").filter(
        col("violations") > 0
    )


def _earliest_violations(findings_df: DataFrame, limit: int) -> DataFrame:
    columns = findings_df.schema["event"].dataType.names
    occurrence = explode(sequence(lit(1), least("violations", lit(limit))))
    exploded_df = _violations(findings_df).select("kind", "event.*", occurrence)
    earliest_df = top_n_per_key(
        exploded_df,
        ["kind"],
        [asc_nulls_last(name) for name in columns],
        limit,
        "ordinal",
    )
    return earliest_df.select("kind", "ordinal", *columns)
