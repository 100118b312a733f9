"""What the jobs shuffle, write, hold in one task and broadcast. All rows are made up for the tests."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.meter import rows_per_task, count_input_rows, collect_stages, measure_job
from tests.rows import (
    SECONDS_PER_DAY,
    BASE_TIME,
    collect_row_counts,
    events_at,
    items,
    collect_second_offsets,
)
from tillroll import settings
from tillroll.analytics.products import count_product_transitions
from tillroll.frames import create_local_df
from tillroll.models.automation import score_users
from tillroll.models.purchase import build_session_features
from tillroll.models.recommend import recommend
from tillroll.operators.changes import diff_rows, apply_changes
from tillroll.operators.dedup import deduplicate_by_day
from tillroll.operators.enrich import deduplicate_and_enrich, enrich
from tillroll.operators.graph import page_rank
from tillroll.operators.lookup import lookup, packed_lookup
from tillroll.plans.customers import deduplicate_table, enrich_table
from tillroll.plans.erasure import erase_users
from tillroll.plans.incremental import CleanEventTable
from tillroll.scratch import materialize
from tillroll.sinks.csv_export import export_csv, read_export

ROWS = 24_000


def make_session_events(
    spark, count: int = ROWS, first: int = 0, products: int = 50
) -> DataFrame:
    """Generate events ten seconds apart, eight per session, with no duplicates."""
    return spark.range(first, first + count, numPartitions=2).selectExpr(
        "timestamp_seconds(id * 10) AS event_time",
        "'view' AS event_type",
        f"pmod(xxhash64(id), {products}) AS product_id",
        "CAST(1 AS decimal(10,2)) AS price",
        "id DIV 8 AS user_id",
        "md5(string(id DIV 8)) AS user_session",
    )


def test_build_deduplicates_enriches_and_partitions_by_day_in_one_shuffle(
    spark, warehouse
):
    warehouse.replace("source", make_session_events(spark))
    warehouse.replace("items", items(spark, (1, 10, "a", "x")))
    table = CleanEventTable(warehouse, "clean")
    assert (
        measure_job(spark, lambda: table.build(["source"], "items")).shuffled_rows
        < 1.1 * ROWS
    )
    assert table.read().count() == ROWS and len(table.read().inputFiles()) == 3
    assert measure_job(spark, table.index_sources) == (0, ROWS)


def test_deduplicate_by_day_removes_duplicates_across_midnight(spark, at_any_size):
    events_df = events_at(
        spark,
        -1,
        0,
        1,
        SECONDS_PER_DAY - 1.000001,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY - 0.5,
        2 * SECONDS_PER_DAY + 0.6,
        3 * SECONDS_PER_DAY - 0.1,
        None,
    )
    expected_offsets = [
        -1,
        SECONDS_PER_DAY - 1.000001,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY - 0.5,
        2 * SECONDS_PER_DAY + 0.6,
        3 * SECONDS_PER_DAY - 0.1,
    ]
    assert collect_second_offsets(
        deduplicate_by_day(events_df)
    ) == collect_second_offsets(events_at(spark, *expected_offsets))


def test_read_with_many_pending_inserts_does_not_shuffle_table(spark, configure):
    configure(settings.BROADCAST_BYTES, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    merged_df = apply_changes(
        make_session_events(spark),
        materialize(
            diff_rows(
                make_session_events(spark, 5), make_session_events(spark, 1_000, ROWS)
            )
        ),
    )
    assert measure_job(spark, lambda: materialize(merged_df)).shuffled_rows < ROWS / 4
    assert collect_row_counts(merged_df) == collect_row_counts(
        make_session_events(spark, ROWS + 995, 5)
    )


def test_deduplicated_table_is_clustered_by_session(spark, warehouse, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    warehouse.replace("customers", make_session_events(spark))
    assert deduplicate_table(warehouse).rows_after == ROWS
    stored_df = warehouse.read("customers")
    session_file_count = (
        stored_df.select("user_session", input_file_name()).distinct().count()
    )
    assert session_file_count < ROWS / 8 + len(stored_df.inputFiles())


def test_product_transitions_have_bounded_task_size(spark, configure):
    configure(settings.TASK_ROWS, 1_000)
    assert (
        rows_per_task(
            spark,
            lambda: materialize(
                count_product_transitions(
                    make_session_events(spark, products=5), "user_session"
                )
            ),
        )
        < 1_600
    )


def test_large_merge_has_bounded_shuffle_and_write_amplification(
    spark, warehouse, configure
):
    configure(settings.BROADCAST_BYTES, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse.replace("source", make_session_events(spark, 100))
    (table := CleanEventTable(warehouse, "clean")).build(["source"])
    metrics = measure_job(
        spark, lambda: table.merge(make_session_events(spark, 2_000, 50), defer=True)
    )
    assert metrics.shuffled_rows < 5 * 2_000 and metrics.written_rows < 5.5 * 2_000
    assert collect_row_counts(table.read()) == collect_row_counts(
        make_session_events(spark, 2_050)
    )


def test_small_merge_reads_catalog_once_and_does_not_recheck_broadcast_size(
    spark, warehouse, monkeypatch
):
    warehouse.replace("source", make_session_events(spark, 100))
    warehouse.replace(
        "items",
        items(
            spark, *((product % 12_000, 10, "a", "x") for product in range(ROWS))
        ).coalesce(1),
    )
    (table := CleanEventTable(warehouse, "clean")).build(["source"], "items")
    with monkeypatch.context() as patcher:
        patcher.setattr(
            "tillroll.operators.changes.fits_broadcast",
            lambda _keys: pytest.fail("measured again"),
        )
        assert (
            count_input_rows(
                spark,
                lambda: table.merge(make_session_events(spark, 10, 100), defer=True),
            )
            < 1.1 * ROWS
        )
    assert collect_row_counts(table.read()) == collect_row_counts(
        enrich(make_session_events(spark, 110), warehouse.read("items"))
    )


def test_hourly_merge_reads_one_second_lookback_without_modifying_it(
    spark, warehouse, configure
):
    configure(settings.BROADCAST_BYTES, -1)
    warehouse.replace(
        "source", events_at(spark, -1.5, -0.75, 0, 7_198.5, 7_199.25, 7_200)
    )
    (table := CleanEventTable(warehouse, "clean")).build(["source"])
    table.index_sources()
    table.merge(events_at(spark, 100, 100, 7_300))
    assert collect_second_offsets(table.read()) == [-1.5, 100, 7_198.5, 7_300]


def test_page_rank_does_not_collect_ranks_each_iteration(spark):
    def measure_collected_bytes(num_nodes: int) -> int:
        ring_edges_df = spark.range(num_nodes).selectExpr(
            "xxhash64(id) AS source",
            f"xxhash64((id + 1) % {num_nodes}) AS target",
            "1L AS weight",
        )
        return sum(
            stage.resultSize()
            for stage in collect_stages(spark, lambda: page_rank(ring_edges_df))
        )

    assert (
        measure_collected_bytes(100_000) - measure_collected_bytes(100) < 50 * 100_000
    )


def test_user_scoring_has_bounded_task_size(spark, configure):
    configure(settings.TASK_ROWS, 1_000)
    assert (
        rows_per_task(
            spark, lambda: materialize(score_users(make_session_events(spark)))
        )
        < 1_600
    )


@pytest.mark.parametrize("largest", [2**31 - 1, 2**63 - 1])
def test_packed_lookup_matches_plain_lookup(spark, largest):
    item_rows = [
        (0, 1, None, "x"),
        (1, 1, "x", None),
        (2, None, None, None),
        (-3, 1, None, "x"),
        (None, 2, "", ""),
    ]
    dimension_df = items(spark, *item_rows, (largest, 2**62 + 1, "a", "X "))
    keys = [0, 0, 1, 2, -3, 4, None, largest, 2**32, 2**32 + 1, -(2**63)]
    fact_df = create_local_df(spark, enumerate(keys), "line int, product_id bigint")
    packed_df = packed_lookup(dimension_df, "product_id")(fact_df)
    expected_df = lookup(fact_df, dimension_df, ["product_id"])
    assert packed_df.dtypes == expected_df.dtypes and collect_row_counts(
        packed_df
    ) == collect_row_counts(expected_df)


def test_packed_lookup_returns_none_for_too_many_keys_or_distinct_values(
    spark, configure
):
    configure(settings.BROADCAST_BYTES, 10_000)
    assert (
        packed_lookup(spark.range(2_000).selectExpr("id", "'x' AS brand"), "id") is None
    )
    assert (
        packed_lookup(spark.range(500).selectExpr("id", "string(id) AS brand"), "id")
        is None
    )


def test_erasing_many_users_does_not_shuffle_table(spark, warehouse, configure):
    configure(settings.BROADCAST_BYTES, 20_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse.replace("customers", make_session_events(spark))
    users_df = spark.range(1_000).toDF("user_id")
    assert (
        measure_job(
            spark, lambda: erase_users(warehouse, ["customers"], users_df)
        ).shuffled_rows
        < ROWS / 4
    )
    assert collect_row_counts(warehouse.read("customers")) == collect_row_counts(
        make_session_events(spark, ROWS - 8_000, 8_000)
    )


def test_erasure_computes_totals_during_validation_and_shares_user_list_across_tables(
    spark, warehouse
):
    tables = ["oct", "nov", "dec"]
    user_count = 1_000
    retained_count = ROWS - 8_000
    for name in tables:
        warehouse.replace(name, make_session_events(spark))
    users_df = spark.range(user_count).toDF("user_id")
    rows_read = count_input_rows(
        spark, lambda: erase_users(warehouse, tables, users_df, totals={"price": F.sum})
    )
    # The user list is read three times (to materialize it, size it and count matching rows),
    # then twice per table (for the rewrite and the validation).
    assert rows_read <= 3 * user_count + len(tables) * (
        2 * ROWS + retained_count + 2 * user_count
    )


@pytest.fixture
def wide_catalog(spark, configure) -> DataFrame:
    """Return a catalog that is too large to broadcast unpacked but has low-cardinality attributes."""
    configure(settings.BROADCAST_BYTES, 20_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return items(
        spark,
        *((product, product % 7, "garden.tools", None) for product in range(1_000)),
    )


def test_low_cardinality_catalog_join_does_not_shuffle_events(spark, wide_catalog):
    events_df = make_session_events(spark, products=1_100)
    expected = collect_row_counts(
        lookup(events_df, wide_catalog, ["product_id"], fits=True)
    )
    assert (
        measure_job(
            spark, lambda: materialize(enrich(events_df, wide_catalog))
        ).shuffled_rows
        < ROWS / 4
    )
    assert collect_row_counts(enrich(events_df, wide_catalog)) == expected


@pytest.mark.parametrize("limit", [20_000, -1])
def test_enriches_by_day_with_packed_or_unpacked_catalog(
    spark, configure, wide_catalog, limit
):
    configure(settings.BROADCAST_BYTES, limit)
    enriched_df = deduplicate_and_enrich(
        events_at(spark, -1, 0, 5, None, None), wide_catalog, by_day=True
    )
    assert collect_row_counts(enriched_df) == collect_row_counts(
        lookup(events_at(spark, -1, 5), wide_catalog, ["product_id"], fits=True)
    )


def test_export_does_not_buffer_rows_in_memory(spark, tmp_path):
    events_df = make_session_events(spark, first=-ROWS // 3)
    stages = collect_stages(spark, lambda: export_csv(events_df, str(tmp_path)))
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() == ROWS
    ] == [0]
    assert collect_row_counts(
        read_export(spark, str(tmp_path), events_df.schema)
    ) == collect_row_counts(events_df)


def test_session_features_have_bounded_task_size(spark, configure):
    configure(settings.TASK_ROWS, 1_000)
    assert (
        rows_per_task(
            spark,
            lambda: materialize(build_session_features(make_session_events(spark))),
        )
        < 1_600
    )


def test_recommendations_have_bounded_task_size(spark, configure):
    configure(settings.TASK_ROWS, 1_000)
    assert (
        rows_per_task(
            spark,
            lambda: recommend(
                make_session_events(spark, 3_000, products=500), BASE_TIME
            ),
        )
        < 1_600
    )


def test_enrich_and_rollback_avoid_shuffling_events_and_use_zstd(
    spark, warehouse, wide_catalog
):
    warehouse.replace("customers", make_session_events(spark))
    warehouse.replace("items", wide_catalog)
    assert (
        measure_job(
            spark, lambda: (enrich_table(warehouse), warehouse.roll_back("customers"))
        ).shuffled_rows
        < ROWS / 4
    )
    tables = warehouse.read_all(["customers", "customers_old"]).values()
    assert [(len(table.columns), table.count()) for table in tables] == [
        (6, ROWS),
        (9, ROWS),
    ]
    assert all(
        file.endswith(".zstd.parquet")
        for table in tables
        for file in table.inputFiles()
    )


def test_writes_use_session_compression_codec(spark, warehouse, configure):
    configure("spark.sql.parquet.compression.codec", "snappy")
    for stored_df in (
        warehouse.replace("customers", make_session_events(spark, 8)),
        materialize(make_session_events(spark, 8)),
    ):
        assert all(file.endswith(".snappy.parquet") for file in stored_df.inputFiles())
