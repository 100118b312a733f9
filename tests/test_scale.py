"""Test scaling behavior that small results do not reveal: shuffle counts and data skew across tasks."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, repeat, spark_partition_id

from tests.rows import items
from tillroll import settings
from tillroll.analytics.sessions import summarize_sessions
from tillroll.operators.dedup import deduplicate, with_previous_time
from tillroll.operators.enrich import deduplicate_and_enrich, enrich
from tillroll.operators.lookup import fits_broadcast
from tillroll.operators.skew import find_hot_keys
from tillroll.queries import insights
from tillroll.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tillroll.sources.dataset import ShopData

ROWS = 120_000


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def skewed_events(spark, *skewed_columns: str) -> DataFrame:
    """Generate events where a third share the same values in ``skewed_columns`` and the rest are unique."""

    def value_expr(column: str) -> str:
        return "if(id % 3 = 0, 0, id)" if column in skewed_columns else "id"

    return spark.range(ROWS, numPartitions=8).selectExpr(
        f"timestamp_seconds({value_expr('event_time')}) AS event_time",
        "'view' AS event_type",
        f"{value_expr('product_id')} AS product_id",
        "CAST(1 AS decimal(10,2)) AS price",
        f"{value_expr('user_id')} AS user_id",
        f"string({value_expr('user_id')}) AS user_session",
    )


@pytest.fixture
def large_catalog(spark, configure) -> DataFrame:
    configure(settings.BROADCAST_BYTES, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return items(spark, (0, 10, "a", "x"), (1, 10, "a", "y"))


def test_deduplication_and_session_summaries_shuffle_once(spark, shop_data):
    events_df = ShopData(spark, shop_data).events()
    assert (
        count_shuffles(deduplicate(events_df))
        == count_shuffles(summarize_sessions(events_df))
        == 1
    )


def test_large_catalog_join_reuses_deduplication_shuffle(spark, large_catalog):
    plan = get_physical_plan(
        deduplicate_and_enrich(skewed_events(spark, "product_id"), large_catalog)
    )
    events_subplan = plan[plan.index("SortMergeJoin") : plan.index("Range (")]
    assert "Broadcast" not in plan
    assert (events_subplan.count("Exchange "), events_subplan.count("Sort ")) == (1, 1)


@pytest.mark.parametrize(
    "shared",
    [
        ["product_id"],
        ["product_id", "user_id"],
        ["product_id", "user_id", "event_time"],
    ],
)
@pytest.mark.parametrize(
    "job",
    [
        enrich,
        deduplicate_and_enrich,
        lambda events_df, _catalog_df: with_previous_time(events_df),
    ],
)
def test_hot_key_does_not_skew_partitions(spark, configure, large_catalog, job, shared):
    configure("spark.sql.adaptive.enabled", False)
    result_df = job(skewed_events(spark, *shared), large_catalog)
    # Hash every column so that column pruning cannot skip the work under test.
    partition_sizes_df = result_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(F.hash(*result_df.columns))
    )
    assert max(partition.rows for partition in partition_sizes_df.collect()) < ROWS / 5


def test_only_high_frequency_keys_are_hot(spark):
    events_df = skewed_events(spark, "product_id")
    assert not find_hot_keys(events_df, ["user_id"])
    assert (
        events_df.filter(find_hot_keys(events_df, ["product_id"]).contains_row).count()
        == ROWS / 3
    )


def test_broadcast_check_uses_uncompressed_size(spark, configure):
    configure(settings.BROADCAST_BYTES, 1_000_000)
    compressible_df = materialize(
        spark.range(1000).withColumn("brand", repeat(lit("x"), 5000))
    )
    assert fits_broadcast(compressible_df.select("id")) and not fits_broadcast(
        compressible_df
    )


def test_purchase_filter_is_pushed_down_to_scan(spark, shop_data, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert "EqualTo(event_type,purchase)" in get_physical_plan(
        insights.daily_revenue(spark, shop_data)
    )


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark))
        assert scoped_dir.is_dir()
    assert outer_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.is_dir() and not scoped_dir.exists()


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpointer = IterationCheckpointer()
    df = checkpointer.next(spark.range(3))
    initial_dir_count = len(list(checkpoint_dir.iterdir()))
    for _ in range(3):
        df = checkpointer.next(df.selectExpr("id + 1 AS id"))
    assert (
        sorted(row.id for row in df.collect()) == [3, 4, 5]
        and len(list(checkpoint_dir.iterdir())) == initial_dir_count
    )
