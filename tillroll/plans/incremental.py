"""Incrementally maintain a table of deduplicated events as its sources change.

Whether an event is a duplicate depends only on raw rows with the same key in the preceding second, including
rows already dropped as duplicates. A merge therefore recomputes only the new rows' keys in the surrounding
seconds, or their whole hours for a large batch, and replacing a source recomputes only the affected days. The
result always matches a full rebuild, and updates are idempotent, so they are safe to retry after an interruption.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from tillroll import settings
from tillroll.errors import RefusedFileError
from tillroll.frames import union_all
from tillroll.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_duration,
    utc_day,
)
from tillroll.operators.changes import SIGN, KeyFilter, diff_rows, diff_disjoint_rows
from tillroll.operators.dedup import (
    ONE_SECOND_RULE,
    deduplicate,
    deduplicate_by_day,
    drop_null_times,
)
from tillroll.operators.enrich import deduplicate_and_enrich, enrich
from tillroll.operators.lookup import estimate_row_bytes
from tillroll.plans.ingest import store_quarantine
from tillroll.schemas import EVENT_COLUMNS, EVENT_KEY, ITEM_COLUMNS
from tillroll.scratch import materialize, scratch_scope
from tillroll.sinks.warehouse import SORTED_BY, Warehouse
from tillroll.sources.csv_files import read_text
from tillroll.sources.csv_parser import EVENT_FILE_SCHEMA, good_rows, parse_lines

log = logging.getLogger(__name__)

DAY = "event_day"
ARRIVALS = "_arrivals"
CHANGES = "_changes"
INDEX = "_sources_by_day"
MAX_TIME_RANGES = 32


def _period(time: Column, seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the period of length ``seconds`` that contains ``time``."""
    return floor(unix_seconds(time) / seconds)


def _period_isin(periods: Collection[int], seconds: int, offset: int = 0) -> Column:
    """Return a predicate for rows whose event time plus ``offset`` seconds falls in one of ``periods``."""
    in_list = ", ".join(map(str, sorted(periods)))
    return (
        expr(f"floor((unix_seconds(event_time) + {offset}) / {seconds}) IN ({in_list})")
        if in_list
        else lit(False)
    )


def _period_range_filter(periods: Collection[int], seconds: int) -> Column:
    """Return a predicate for rows in one of ``periods`` or in the second before one.

    The time ranges enable data skipping in scans. If there would be too many ranges, those with the smallest
    gaps between them are merged, and the exact predicate drops the rows in those gaps before any shuffle.
    """
    if not periods:
        return lit(False)
    sorted_periods = sorted(periods)
    time = col("event_time")
    gaps = nlargest(
        MAX_TIME_RANGES - 1,
        ((b - a, a, b) for a, b in pairwise(sorted_periods) if b > a + 1),
    )
    bounds = sorted(
        [
            sorted_periods[0],
            sorted_periods[-1],
            *(period for _, *endpoints in gaps for period in endpoints),
        ]
    )
    range_predicates = (
        time.between(
            timestamp_seconds(lit(first * seconds - 1)),
            timestamp_seconds(lit((last + 1) * seconds)),
        )
        for first, last in zip(bounds[::2], bounds[1::2], strict=True)
    )
    exact_predicates = (_period_isin(periods, seconds, offset) for offset in (0, 1))
    return reduce(or_, range_predicates) & reduce(or_, exact_predicates)


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn(DAY, utc_day("event_time"))


class _NearbyEventFilter:
    """Selects rows that share a key with an event in ``new_df`` and fall within a few seconds of it.

    If there are too many keys to broadcast, all rows in the same hours are selected. Filtering those by key
    would shuffle both sides of the join, which costs more than recomputing them.
    """

    def __init__(self, new_df: DataFrame):
        second = _period(col("event_time"), 1)
        nearby_df = new_df.select(
            *EVENT_KEY,
            posexplode(sequence(second - 1, second + 1)).alias("place", "_second"),
        )
        by_hour = nearby_df.groupBy(floor(col("_second") / SECONDS_PER_HOUR))
        bytes_by_hour = dict(
            by_hour.agg(F.sum(estimate_row_bytes(nearby_df))).collect()
        )
        self._hours = set(bytes_by_hour)
        self.fits = sum(
            bytes_by_hour.values()
        ) <= settings.get_broadcast_threshold_bytes(new_df.sparkSession)
        self._deciding = self._affected = None
        if self.fits:
            keys_df = materialize(
                nearby_df.groupBy(*EVENT_KEY, "_second").agg(
                    (F.max("place") > 0).alias("affected")
                )
            )
            self._deciding = KeyFilter(keys_df.drop("affected"), known_to_fit=True)
            self._affected = KeyFilter(
                keys_df.filter("affected").drop("affected"), known_to_fit=True
            )

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows that a new event may turn into duplicates: those in the same second or the next."""
        return self._matching(
            df.filter(_period_isin(self._hours, SECONDS_PER_HOUR)), self._affected
        )

    def deciding(self, df: DataFrame) -> DataFrame:
        """Return the affected rows plus the one-second lookback needed to deduplicate them."""
        return self._matching(df, self._deciding)

    def _matching(self, df: DataFrame, key_filter: KeyFilter | None) -> DataFrame:
        if DAY in df.columns:
            df = df.filter(
                unix_date(DAY).isin(
                    {
                        (hour - lookback) // 24
                        for hour in self._hours
                        for lookback in (0, 1)
                    }
                )
            )
        df = df.filter(_period_range_filter(self._hours, SECONDS_PER_HOUR))
        if key_filter is None:
            return df
        return key_filter(df.withColumn("_second", _period(col("event_time"), 1))).drop(
            "_second"
        )


@dataclass(frozen=True)
class CleanEventTable:
    """Manages the day-partitioned table ``name`` and ``<name>_arrivals``, which holds the raw rows merged so far."""

    warehouse: Warehouse
    name: str

    @property
    def arrivals(self) -> str:
        return self.name + ARRIVALS

    @property
    def changes(self) -> str:
        return self.name + CHANGES

    def build(self, sources: Sequence[str], items: str | None = None) -> None:
        """Write the deduplicated events from ``sources``, enriched if an ``items`` table is given.

        Both arguments are saved in the table metadata, so later updates do not need to pass them again.
        """
        raw_df = self._raw_events(self.warehouse.read_all(sources))
        metadata = {"sources": list(sources), "items": items, SORTED_BY: ["event_time"]}
        self.warehouse.replace(
            self.name, self._cleaned(raw_df, items), partition_by=DAY, notes=metadata
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name).drop(DAY)

    def index_sources(self) -> None:
        """Copy the sources, partitioned by day and sorted by time, so a merge scans only the affected hours.

        This is worthwhile for frequent merges. The index is used only while the source versions are unchanged.
        Each source spans only a few days, so its tasks write to those partitions directly, without a shuffle.
        """
        self.warehouse.recover(self.name)
        if not self._is_indexed():
            source_dfs = self.warehouse.read_all(self._sources())
            events = drop_null_times(
                union_all(df.select(*EVENT_COLUMNS) for df in source_dfs.values())
            )
            metadata = {
                "versions": self.warehouse.versions(list(source_dfs)),
                SORTED_BY: ["event_time"],
            }
            sorted_df = _with_day(events).sortWithinPartitions(DAY, "event_time")
            self.warehouse.replace(
                self.name + INDEX, sorted_df, partition_by=DAY, notes=metadata
            )

    def merge(
        self, events: DataFrame, *, list_changes: bool = False, defer: bool = False
    ) -> None:
        """Merge new and late-arriving ``events``, ignoring rows with a null timestamp.

        A late row just before a matching stored event removes that event as a duplicate. With ``list_changes``,
        ``<name>_changes`` is overwritten with this merge's inserts and deletes. With ``defer``, they are only
        appended as pending changes, and no partition is rewritten until ``Warehouse.settle`` applies them.
        """
        warehouse = self.warehouse
        warehouse.recover(self.name)
        sources = [self.name + INDEX] if self._is_indexed() else self._sources()
        template_df = warehouse.catalog.read(self.name).select(*EVENT_COLUMNS, DAY)
        warehouse.ensure(self.arrivals, template_df, DAY)

        with scratch_scope():
            new_df = materialize(
                _with_day(drop_null_times(events)).to(template_df.schema)
            )
            nearby = _NearbyEventFilter(new_df)
            arrivals_df = materialize(warehouse.read(self.arrivals, nearby.deciding))
            source_df = union_all(
                warehouse.read(source, nearby.deciding).select(*EVENT_COLUMNS)
                for source in sources
            )
            raw_df = union_all(
                df.select(*EVENT_COLUMNS)
                for df in (new_df, arrivals_df, materialize(source_df))
            )
            deduplicated_df = nearby.affected(deduplicate(raw_df))
            changes_df = materialize(
                self._changes(
                    warehouse.read(self.name, nearby.affected),
                    deduplicated_df,
                    few=nearby.fits,
                )
            )
            if list_changes:
                change_type = when(col(SIGN) > 0, "insert").otherwise("delete")
                warehouse.replace(
                    self.changes,
                    changes_df.select(change_type.alias("change_type"), *EVENT_COLUMNS),
                )
            warehouse.defer_changes(
                self.arrivals, new_df.subtract(arrivals_df).withColumn(SIGN, lit(1))
            )
            warehouse.defer_changes(self.name, changes_df)
        if not defer:
            warehouse.settle(self.name)

    def replace_source(
        self, source: str, events: DataFrame, *, allow_empty: bool = False
    ) -> None:
        """Overwrite one source table with ``events`` and recompute the days affected by its old or new rows.

        Empty input is rejected unless ``allow_empty`` is set. The source is published last, so after
        an interruption its old rows are still available to determine which days to recompute.
        """
        self.warehouse.settle(self.name)
        self.warehouse.recover(source)
        source_dfs = self.warehouse.read_all(self._sources())
        if source not in source_dfs:
            raise ValueError(
                f"{self.name} is built from {list(source_dfs)}, not from {source}"
            )
        with self.warehouse.replacing(
            source, events.to(source_dfs[source].schema)
        ) as staged_df:
            if not allow_empty and staged_df.isEmpty():
                raise RefusedFileError(
                    f"the delivery for {source} has no rows, so {source} stays as it is"
                )
            affected_days = array(
                utc_day("event_time"),
                utc_day(add_duration("event_time", ONE_SECOND_RULE.tolerance)),
            )
            days_df = (
                drop_null_times(source_dfs[source].unionByName(staged_df))
                .select(explode(affected_days).alias(DAY))
                .distinct()
            )
            days = dict(
                days_df.select(unix_date(DAY), col(DAY).cast("string")).collect()
            )
            raw_df = self._raw_events({**source_dfs, source: staged_df}).filter(
                _period_range_filter(days, SECONDS_PER_DAY)
            )
            recomputed_df = self._cleaned(
                raw_df, self.warehouse.notes(self.name)["items"]
            ).filter(unix_date(DAY).isin(*days))
            self.warehouse.replace_partitions(
                self.name, recomputed_df, DAY, list(days.values())
            )
        log.info("%s: recomputed %d days", self.name, len(days))

    def replace_source_from_files(
        self, source: str, paths: Sequence[str], *, allow_empty: bool = False
    ) -> dict[str, int]:
        """Overwrite a source with the valid rows of redelivered CSV files and return invalid line counts by reason.

        Invalid lines are written to ``<source>_quarantine``. An empty list of files is always rejected.
        """
        if not paths:
            raise RefusedFileError(
                f"no file was delivered for {source}, so it stays as it is"
            )
        parsed = parse_lines(read_text(self.warehouse.spark, paths), EVENT_FILE_SCHEMA)
        quarantine_df = store_quarantine(
            self.warehouse, [parsed], f"{source}_quarantine"
        )
        invalid_counts = dict(quarantine_df.groupBy("reason").count().collect())
        log.log(
            logging.WARNING if invalid_counts else logging.INFO,
            "%s: bad lines by reason: %s",
            source,
            invalid_counts,
        )
        self.replace_source(source, good_rows(parsed), allow_empty=allow_empty)
        return invalid_counts

    def _sources(self) -> list[str]:
        self.warehouse.require(self.name)
        metadata = self.warehouse.notes(self.name)
        if "sources" not in metadata or "items" not in metadata:
            raise ValueError(
                f"{self.name} was not built as a table of clean events by day"
            )
        return metadata["sources"]

    def _is_indexed(self) -> bool:
        warehouse = self.warehouse
        index = self.name + INDEX
        warehouse.recover(index)
        return warehouse.exists(index) and warehouse.notes(index)[
            "versions"
        ] == warehouse.versions(self._sources())

    def _raw_events(self, source_dfs: Mapping[str, DataFrame]) -> DataFrame:
        dfs = list(source_dfs.values())
        self.warehouse.recover(self.arrivals)
        if self.warehouse.exists(self.arrivals):
            dfs.append(self.warehouse.read(self.arrivals))
        return union_all(df.select(*EVENT_COLUMNS) for df in dfs)

    def _cleaned(self, raw_df: DataFrame, items: str | None) -> DataFrame:
        if items:
            events = deduplicate_and_enrich(
                raw_df, self.warehouse.read(items), by_day=True
            )
        else:
            events = deduplicate_by_day(raw_df)
        return _with_day(events).sortWithinPartitions(DAY, "event_time")

    def _changes(
        self, stored_df: DataFrame, deduplicated_df: DataFrame, *, few: bool
    ) -> DataFrame:
        """Return the inserts and deletes that turn ``stored_df`` into ``deduplicated_df``. Only inserts are enriched.

        Each key has at most one deduplicated event per second. So if the (key, second) pairs are small
        enough to broadcast, as indicated by ``few``, the deletes and inserts are too.
        """
        stored_df = materialize(stored_df)
        diff_df = materialize(
            diff_rows(stored_df.select(*EVENT_COLUMNS).distinct(), deduplicated_df)
        )
        inserts_df = diff_df.filter(col(SIGN) > 0).drop(SIGN)
        deletes_df = KeyFilter(
            diff_df.filter(col(SIGN) < 0).drop(SIGN), known_to_fit=few
        )(stored_df)
        if items := self.warehouse.notes(self.name)["items"]:
            product_filter = KeyFilter(
                inserts_df.select("product_id"), known_to_fit=few
            )
            inserts_df = enrich(
                inserts_df,
                materialize(
                    product_filter(self.warehouse.read(items)).select(*ITEM_COLUMNS)
                ),
            )
        return diff_disjoint_rows(deletes_df, _with_day(inserts_df))
