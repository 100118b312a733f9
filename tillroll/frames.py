"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("a union needs at least one input")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps query planning fast when a folder yields thousands of inputs.
    middle = len(dfs) // 2
    left, right = (
        union_all(half, fill_missing=fill_missing)
        for half in (dfs[:middle], dfs[middle:])
    )
    return left.unionByName(right, allowMissingColumns=fill_missing)


def union_with_source(
    tables: Mapping[str, DataFrame], source_column: str = "source_table"
) -> DataFrame:
    """Union ``tables``, recording each row's source table name in ``source_column``."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
