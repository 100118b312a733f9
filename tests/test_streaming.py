"""Test the streaming jobs with out-of-order rows, restarts and replayed batches."""

from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.meter import measure_job
from tests.rows import (
    SECONDS_PER_DAY,
    timestamp_at,
    collect_row_counts,
    event,
    events,
    events_at,
    items,
    make_csv_line,
    collect_second_offsets,
    write_csv,
    write_edge_case_folder,
)
from tillroll import settings
from tillroll.frames import create_local_df
from tillroll.plans.incremental import CleanEventTable
from tillroll.plans.item_table import ItemTable
from tillroll.schemas import ARRIVAL_SCHEMA, ITEM_UPDATE_SCHEMA
from tillroll.streaming.feed import StreamOptions, read_feed
from tillroll.streaming.files import start_file_ingest
from tillroll.streaming.match_rate import start_hourly_match_rate
from tillroll.streaming.runs import start_deduplication, start_visits
from tillroll.streaming.tables import (
    start_clean_events,
    start_enrichment,
    start_item_upserts,
)


def make_received_event(
    event_seconds: float | None, received_seconds: float, **columns
) -> tuple:
    return *event(event_seconds, **columns), timestamp_at(received_seconds)


def crash_before_commit(start_query) -> None:
    """Fail a stream after its sink finishes but before Spark commits the batch, forcing a replay on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer: DataStreamWriter, sink) -> DataStreamWriter:
        def write_then_crash(*args) -> None:
            sink(*args)
            raise RuntimeError("a crash made up for the test")

        return original_foreach_batch(writer, write_then_crash)

    with patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch):
        with pytest.raises(StreamingQueryException, match="made up"):
            start_query().awaitTermination()


class StreamFeeder:
    """Feeds rows to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, base_dir: Path, job, schema: str = ARRIVAL_SCHEMA):
        self._spark = spark
        self._home = base_dir
        self._job = job
        self._schema = schema

    def deliver(self, *rows: tuple, replayed: bool = False) -> None:
        input_dir = str(self._home / "inbox")
        create_local_df(self._spark, rows, self._schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        options = StreamOptions(str(self._home / "checkpoint"))
        start_query = partial(
            self._job, read_feed(self._spark, input_dir, self._schema), options
        )
        if replayed:
            crash_before_commit(start_query)
        start_query().awaitTermination()


def test_deduplication_keeps_earliest_event_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    feeder = StreamFeeder(
        spark, tmp_path, partial(start_deduplication, warehouse=warehouse, table="kept")
    )
    feeder.deliver(
        make_received_event(0, 20),
        make_received_event(10, 20),
        make_received_event(12, 20),
        make_received_event(400 * SECONDS_PER_DAY, 20),
    )
    assert collect_second_offsets(warehouse.read("kept")) == [
        0,
        10,
        12,
        400 * SECONDS_PER_DAY,
    ]

    feeder.deliver(
        make_received_event(-1, SECONDS_PER_DAY - 1),
        make_received_event(11, SECONDS_PER_DAY),
        make_received_event(9, SECONDS_PER_DAY + 10),
        make_received_event(None, SECONDS_PER_DAY),
        replayed=True,
    )
    assert collect_second_offsets(warehouse.read("kept")) == [
        -1,
        10,
        400 * SECONDS_PER_DAY,
    ]
    assert collect_second_offsets(warehouse.read("kept_set_aside")) == [9, None]


def test_late_event_merges_two_visits_and_is_counted_once(spark, warehouse, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, partial(start_visits, warehouse=warehouse, table="visits")
    )
    feeder.deliver(
        make_received_event(-1800, 0),
        make_received_event(1800, 1800),
        make_received_event(3600.5, 3601),
        make_received_event(0, 0, user=None),
    )
    assert warehouse.read("visits").count() == 3

    feeder.deliver(make_received_event(0, 9000, kind="purchase"), replayed=True)
    visits_df = warehouse.read("visits")
    assert (
        collect_second_offsets(visits_df, "first_time"),
        collect_second_offsets(visits_df, "last_time"),
    ) == ([-1800, 3600.5], [1800, 3600.5])
    assert collect_row_counts(
        visits_df.select("event_rows", "purchase_rows")
    ) == Counter([(3, 1), (1, 0)])


def test_future_dated_event_does_not_make_other_events_late(spark, warehouse, tmp_path):
    catalog_df = items(spark, (1, 10, None, None), (2, None, None, "x"))
    feeder = StreamFeeder(
        spark,
        tmp_path,
        partial(
            start_hourly_match_rate,
            warehouse=warehouse,
            table="hours",
            catalog=catalog_df,
        ),
    )
    feeder.deliver(
        make_received_event(0, 0), make_received_event(9 * SECONDS_PER_DAY, 5)
    )
    feeder.deliver(
        make_received_event(1, SECONDS_PER_DAY + 1, product=2),
        make_received_event(2, SECONDS_PER_DAY + 1, product=3),
        make_received_event(0, SECONDS_PER_DAY + 1),
        replayed=True,
    )
    feeder.deliver(make_received_event(9 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY))
    hourly_df = warehouse.read("hours").orderBy("hour_start")
    assert collect_second_offsets(hourly_df, "hour_start") == [0, 9 * SECONDS_PER_DAY]
    assert [
        (row.event_rows, str(row.match_percent)) for row in hourly_df.collect()
    ] == [(3, "33.33"), (2, "100.00")]


def test_hourly_counts_are_independent_of_arrival_order_and_batching(
    spark, warehouse, tmp_path
):
    for second in (
        9 * SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY,
        0,
        9 * SECONDS_PER_DAY + 1,
        1,
    ):
        create_local_df(
            spark, [make_received_event(second, second)], ARRIVAL_SCHEMA
        ).write.parquet(str(tmp_path / "inbox"), "append")
    stream_df = read_feed(spark, str(tmp_path / "inbox"), ARRIVAL_SCHEMA, 1)
    options = StreamOptions(str(tmp_path / "state"))
    start_hourly_match_rate(
        stream_df, options, warehouse, "hours", items(spark)
    ).awaitTermination()
    assert [
        row.event_rows
        for row in warehouse.read("hours").orderBy("hour_start").collect()
    ] == [2, 1, 2]


def test_batch_merged_before_replay_is_counted_once(
    spark, warehouse, tmp_path, configure
):
    configure(settings.PENDING_BATCHES, 2)
    feeder = StreamFeeder(
        spark, tmp_path, partial(start_visits, warehouse=warehouse, table="visits")
    )
    feeder.deliver(make_received_event(-5, 0))
    feeder.deliver(make_received_event(5, 5), replayed=True)
    assert warehouse.tables() == ["visits"] and [
        row.event_rows for row in warehouse.read("visits").collect()
    ] == [2]


@pytest.mark.parametrize("job", ["customers", "deduplication", "visits", "items"])
def test_small_batch_into_large_table_shuffles_and_writes_few_rows(
    spark, warehouse, tmp_path, job
):
    initial_rows = [
        make_received_event(user, user, user=user) for user in range(20_000)
    ]
    schema = ARRIVAL_SCHEMA
    update_rows = [
        make_received_event(user - 0.5, user, user=user)
        for user in range(5, 20_000, 2_000)
    ]
    if job == "items":
        initial_rows = [
            (product, 1, "a", "x", timestamp_at(0)) for product in range(20_000)
        ]
        update_rows = [(product, 1, "a", "y", timestamp_at(1)) for product in range(10)]
        (table := ItemTable(warehouse, "live")).build(items(spark))
        start_query = partial(start_item_upserts, table=table)
        schema = ITEM_UPDATE_SCHEMA
    elif job == "customers":
        warehouse.replace(
            "nov",
            events(
                spark, (event(user, product=2, user=user) for user in range(20_000))
            ),
        )
        warehouse.replace(
            "items",
            items(spark, *((product, 1, "a", "x") for product in range(20_000))),
        )
        (table := CleanEventTable(warehouse, "live")).build(["nov"], "items")
        start_query = partial(start_clean_events, table=table)
    else:
        start_query = partial(
            start_visits if job == "visits" else start_deduplication,
            warehouse=warehouse,
            table="live",
        )
    (feeder := StreamFeeder(spark, tmp_path, start_query, schema)).deliver(
        *initial_rows
    )
    warehouse.settle("live")
    rows_before = collect_row_counts(warehouse.read("live"))

    metrics = measure_job(spark, lambda: feeder.deliver(*update_rows))
    assert metrics.shuffled_rows < 300 and metrics.written_rows < 300
    rows_after = collect_row_counts(warehouse.read("live"))
    assert (
        (rows_before - rows_after).total() == (rows_after - rows_before).total() == 10
    )


def test_every_arrival_is_enriched_exactly_once(spark, warehouse, tmp_path):
    catalog_df = items(spark, (1, 10, "a", "x"), (1, 10, "a", "y"))
    feeder = StreamFeeder(
        spark,
        tmp_path,
        partial(
            start_enrichment, warehouse=warehouse, table="events", catalog=catalog_df
        ),
    )
    feeder.deliver(
        make_received_event(0, 0),
        make_received_event(0, 0),
        make_received_event(None, 0, product=2),
        replayed=True,
    )
    assert collect_row_counts(warehouse.read("events").select("brand")) == Counter(
        [("x",), ("x",), (None,)]
    )


def test_clean_table_accepts_arbitrarily_late_events(spark, warehouse, tmp_path):
    warehouse.replace("nov", events_at(spark, 0, 50))
    (table := CleanEventTable(warehouse, "clean")).build(["nov"])
    StreamFeeder(spark, tmp_path, partial(start_clean_events, table=table)).deliver(
        make_received_event(-1, 99 * SECONDS_PER_DAY), replayed=True
    )
    assert collect_second_offsets(table.read()) == [-1, 50]
    assert warehouse.read(table.arrivals).count() == 1


def test_item_upsert_ignores_stale_update(spark, warehouse, tmp_path):
    (table := ItemTable(warehouse, "current")).build(
        items(spark, (1, 10, "a", "first"))
    )
    feeder = StreamFeeder(
        spark, tmp_path, partial(start_item_upserts, table=table), ITEM_UPDATE_SCHEMA
    )
    feeder.deliver((1, 10, "a", "newer", timestamp_at(9)))
    feeder.deliver((1, 10, "a", "older", timestamp_at(1)), replayed=True)
    assert [row.brand for row in table.read().collect()] == ["newer"]


def test_each_input_line_is_loaded_or_quarantined_exactly_once(warehouse, tmp_path):
    input_dir = tmp_path / "in box"
    start_query = partial(
        start_file_ingest,
        str(input_dir),
        StreamOptions(str(tmp_path / "checkpoint")),
        warehouse,
        "events",
    )
    write_csv(input_dir / "a.csv", make_csv_line(0), make_csv_line(0))
    write_csv(input_dir / "old" / "b.csv", make_csv_line(1))
    start_query().awaitTermination()

    write_csv(
        input_dir / "c 100%.csv",
        "7,2022-11-01 00:00:02",
        "broken on purpose",
        header="user_id,event_time",
    )
    crash_before_commit(start_query)
    start_query().awaitTermination()
    assert collect_second_offsets(warehouse.read("events")) == [0, 0, 2]
    assert [row.line_text for row in warehouse.read("events_quarantine").collect()] == [
        "broken on purpose"
    ]


def test_ingest_discovers_all_files_and_quarantines_unreadable_ones(
    warehouse, tmp_path
):
    input_dir, _ = write_edge_case_folder(tmp_path / "inbox")
    start_query = partial(
        start_file_ingest,
        input_dir,
        StreamOptions(str(tmp_path / "checkpoint")),
        warehouse,
        "events",
    )
    start_query().awaitTermination()
    write_csv(tmp_path / "inbox" / "_alone.csv", make_csv_line(6))
    start_query().awaitTermination()
    assert collect_second_offsets(warehouse.read("events")) == list(range(7))
    assert [row.reason for row in warehouse.read("events_quarantine").collect()] == [
        "unreadable"
    ]


def test_running_stream_discovers_hidden_file_without_other_input(warehouse, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    query = start_file_ingest(
        str(input_dir),
        StreamOptions(str(tmp_path / "checkpoint"), "1 second"),
        warehouse,
        "events",
    )
    Path(write_csv(tmp_path / "_a.csv", make_csv_line(0))).rename(input_dir / "_a.csv")
    for _ in range(120):
        if warehouse.partitions("events") or query.awaitTermination(1):
            break
    query.stop()
    assert collect_second_offsets(warehouse.read("events")) == [0]
