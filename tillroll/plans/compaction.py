"""Compact the small files created by appends to a partitioned table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from tillroll import settings
from tillroll.errors import RowCountError
from tillroll.operators.lookup import lookup
from tillroll.scratch import materialize
from tillroll.sinks.catalog import partition_name
from tillroll.sinks.warehouse import SORTED_BY, Warehouse

ROWS_PER_FILE = 1_000_000


def compact_table(
    warehouse: Warehouse, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite partitions that contain a file with more than ``rows_per_file`` rows, or whose files average
    less than half that size. Other partitions, the table layout and appended batch names are preserved.

    Returns ``row_count``, ``files_before``, ``files_after`` and ``largest_file_rows`` for each partition.
    """
    warehouse.settle(table)
    warehouse.require(table)
    column = warehouse.catalog.partition_column(table)
    if column not in warehouse.read(table).columns:
        raise ValueError(f"{table} is not partitioned by one of its columns")

    files_df = materialize(_files(warehouse, table, column))
    too_many_files = col("files") > ceil(2 * col("row_count") / rows_per_file)
    to_compact_df = _partition_file_stats(files_df, column).filter(
        too_many_files | (col("largest_file_rows") > rows_per_file)
    )
    if row_counts := dict(
        to_compact_df.select(partition_name(column), "row_count").collect()
    ):
        df = _repartition_for_compaction(
            warehouse,
            table,
            column,
            files_df,
            partition_name(column).isin(*row_counts),
            rows_per_file,
        )
        with (
            settings.overridden(
                warehouse.spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}
            ),
            warehouse.replacing_partitions(
                table, df, column, list(row_counts)
            ) as staged_df,
        ):
            if (staged_count := staged_df.count()) != sum(row_counts.values()):
                raise RowCountError(
                    f"{table} was not compacted: {sum(row_counts.values())} rows became {staged_count}"
                )

    before_df = _partition_file_stats(files_df, column).select(
        partition_name(column).alias("name"), col("files").alias("files_before")
    )
    after_df = _partition_file_stats(
        materialize(_files(warehouse, table, column)) if row_counts else files_df,
        column,
    )
    return after_df.join(before_df, partition_name(column) == col("name")).select(
        column,
        "row_count",
        "files_before",
        col("files").alias("files_after"),
        "largest_file_rows",
    )


def _files(warehouse: Warehouse, table: str, column: str) -> DataFrame:
    stored_df = warehouse.catalog.read(table).select(
        column, col("_metadata.file_path").alias("_file")
    )
    return stored_df.groupBy(column, "_file").count()


def _partition_file_stats(files_df: DataFrame, column: str) -> DataFrame:
    return files_df.groupBy(column).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("files"),
        F.max("count").alias("largest_file_rows"),
    )


def _repartition_for_compaction(
    warehouse: Warehouse,
    table: str,
    column: str,
    files_df: DataFrame,
    predicate: Column,
    rows_per_file: int,
) -> DataFrame:
    """Shuffle partitions matching ``predicate`` into file-sized groups, based on row position in the existing files."""
    window = Window.partitionBy(column).orderBy("_file")
    offsets_df = files_df.filter(predicate).select(
        "_file", (F.sum("count").over(window) - col("count")).alias("_start")
    )
    stored_df = warehouse.catalog.read(table)
    indexed_df = stored_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    ).filter(predicate)
    output_file_id = expr(f"(_start + _index) DIV {rows_per_file}")
    assigned_df = lookup(indexed_df, offsets_df, ["_file"]).select(
        *stored_df.columns, output_file_id.alias("_new")
    )
    sort_columns = warehouse.notes(table).get(SORTED_BY, ())
    return (
        assigned_df.repartition(column, "_new")
        .drop("_new")
        .sortWithinPartitions(column, *sort_columns)
    )
