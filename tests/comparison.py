"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.queries.sql import with_shared_relations
from tillroll.sources.dataset import TABLE_SCHEMAS


class DuckDbDataset:
    """Exposes a dataset's tables as views in an in-process DuckDB database."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        self._connection.execute("SET timezone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'"
            )

    def table(self, statement: str) -> pa.Table:
        return pa.table(self._connection.sql(statement).arrow())

    def rows(self, statement: str) -> list[tuple]:
        """Execute a SQL statement, which may reference the shared relations, and return its rows."""
        return self._connection.execute(with_shared_relations(statement)).fetchall()


def row_multiset(table: pa.Table) -> Counter:
    """Count occurrences of each row, converting timestamps to microseconds and rounding floats."""

    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_floating(column.type):
            return [value and round(value, 12) for value in column.to_pylist()]
        if pa.types.is_list(column.type):
            return [tuple(values) for values in column.to_pylist()]
        return column.to_pylist()

    return Counter(zip(*map(normalize_column, table.columns), strict=True))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match in any order."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"{extra.total()} extra rows, such as {list(extra)[:2]}; {missing.total()} missing, such as {list(missing)[:2]}"
