"""Helpers for reading a corpus and adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tillroll.frames import quoted
from tillroll.operators.lookup import fits_broadcast, lookup


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_rows(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` at the top level."""
    return input_df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_rows(packed_df: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``result_cols`` replaces the field of the same name or is appended."""
    columns = {
        name.lower(): col(f"row.{quoted(name)}")
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(columns | {name: col(name) for name in result_cols}).values()
    )


def join_lookup(input_df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Add the non-key columns of ``table`` using a null-safe, skew-tolerant join on ``key``."""
    join_key = struct(key).alias("_key")
    return lookup(
        input_df.select("*", join_key), table.select(join_key, "*").drop(key), ["_key"]
    ).drop("_key")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if its measured size is small enough."""
    return broadcast(table) if fits_broadcast(table) else table


def sample_labels(labels: DataFrame, label_col: str, max_documents: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for a deterministic sample of up to ``max_documents`` documents.

    Rows with a null ID or label are dropped. Conflicting labels for a document resolve to the maximum.
    """
    valid_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    return (
        valid_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
