"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import generate_edge_case_tables, write_tables
from tillroll import settings
from tillroll.session import create_session
from tillroll.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, for which the JVM's slow optimizing compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(base_dir / "shared 100% folder"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            # A fractional UTC offset (+05:30) exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            # The Spark UI is disabled, but stage metrics are retained for tests that count shuffled rows.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide ``configure(key, value)``, which overrides a setting until the test ends."""
    with ExitStack() as overrides:
        yield lambda key, value: overrides.enter_context(
            settings.overridden(spark, {key: value})
        )


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force small inputs through the code paths for hot keys and dimensions too large to broadcast."""
    configure(settings.HOT_KEY_ROWS, 3)
    configure(settings.BROADCAST_BYTES, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request) -> None:
    """Run a test once with the default settings and once with :func:`as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


def dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def shop_data() -> str:
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop_data() -> str:
    return dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Write a dataset with no events, no items and header-only landing files."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {"landing_files": generate_edge_case_tables()["landing_files"]},
    )
