"""Compare every deterministic query against its reference SQL in DuckDB."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.comparison import DuckDbDataset, assert_same_table
from tillroll.queries.registry import all_queries
from tillroll.queries.sql import load_statements

QUERIES = all_queries()
STATEMENTS = load_statements()


def check_queries(spark, query_names: Iterable[str], data_dir: str) -> None:
    """Check queries against DuckDB concurrently, since planning dominates the runtime of small queries."""

    def check_query(name: str) -> None:
        assert_same_table(
            QUERIES[name](spark, data_dir),
            DuckDbDataset(data_dir).table(STATEMENTS[name]),
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(check_query), name)
            for name in query_names
        }
    if failures := {
        name: error for name, future in futures.items() if (error := future.exception())
    }:
        raise ExceptionGroup(", ".join(failures), list(failures.values()))


@pytest.mark.parametrize("data", ["shop_data", "odd_data", "empty_data"])
@pytest.mark.parametrize(
    "module", sorted({query.__module__ for query in QUERIES.values()})
)
def test_queries_match_reference_sql(spark, request, module, data):
    query_names = [name for name in STATEMENTS if QUERIES[name].__module__ == module]
    check_queries(spark, query_names, request.getfixturevalue(data))


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
