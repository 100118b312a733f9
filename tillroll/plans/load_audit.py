"""Reconcile previously loaded tables against their source CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from tillroll.frames import create_local_df, union_all
from tillroll.functions.measures import total
from tillroll.quality.files import line_counts
from tillroll.sinks.warehouse import Warehouse, to_table_name
from tillroll.sources.csv_files import read_folder, stem
from tillroll.sources.csv_parser import (
    EVENT_FILE_SCHEMA,
    FileSchema,
    good_rows,
    parse_lines,
    source_name,
)


def audit_folder(
    warehouse: Warehouse, folder: str, schema: FileSchema = EVENT_FILE_SCHEMA
) -> DataFrame:
    """Report the physical line count, table row count and content differences for each CSV in ``folder``.

    Valid lines are matched one-to-one with identical table rows. ``missing_rows`` counts unmatched lines, and
    ``extra_rows`` counts unmatched table rows. A file has ``passed`` if its table exists and both counts are
    zero. An unreadable file has null ``csv_lines`` and fails. Nothing is written.
    """
    text = read_folder(warehouse.spark, folder)
    table_names = {
        path: to_table_name(stem(path)) for path in (*text.headers, *text.unreadable)
    }
    tables = {
        path: warehouse.read(name)
        for path, name in table_names.items()
        if warehouse.exists(name)
    }

    source_df = good_rows(parse_lines(text, schema), "file_path").withColumn(
        "stored", lit(0)
    )
    target_dfs = (
        df.select(
            *(set(schema) & set(df.columns)),
            lit(path).alias("file_path"),
            lit(1).alias("stored")
        )
        for path, df in tables.items()
    )
    count_diff = col("stored") - col("written")
    diff_df = (
        union_all([source_df, *target_dfs], fill_missing=True)
        .groupBy("file_path", *schema)
        .agg(F.sum("stored").alias("stored"), F.sum(1 - col("stored")).alias("written"))
        .withColumns(
            {
                "missing": greatest(-count_diff, lit(0)),
                "extra": greatest(count_diff, lit(0)),
            }
        )
        .select("file_path", "stored", "missing", "extra")
    )
    load_statuses = ((path, path in tables) for path in table_names)
    files_df = create_local_df(
        warehouse.spark, load_statuses, "file_path string, loaded boolean"
    )
    report_df = (
        union_all([files_df, line_counts(text), diff_df], fill_missing=True)
        .groupBy(source_name().alias("table_name"))
        .agg(
            F.sum("csv_lines").alias("csv_lines"),
            when(F.max("loaded"), total("stored")).alias("table_rows"),
            total("missing").alias("missing_rows"),
            total("extra").alias("extra_rows"),
        )
    )
    is_comparable = isnotnull("csv_lines") & isnotnull("table_rows")
    return report_df.withColumn(
        "passed", is_comparable & (col("missing_rows") + col("extra_rows") == 0)
    )
