"""Select the top N rows of a table, overall or per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark limits each key to ``n`` rows per partition before the shuffle, so this is safe for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, with all its columns. Null keys form one group."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def top_n_rows(
    df: DataFrame, order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows overall, numbered from 1. Only those rows enter the single-partition window."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order)))
