"""Line count reconciliation for CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from tillroll.frames import union_all
from tillroll.functions.measures import total
from tillroll.functions.values import parse_uuid
from tillroll.operators.dedup import deduplicate
from tillroll.operators.items import product_listings
from tillroll.schemas import EVENT_COLUMNS
from tillroll.scratch import materialize
from tillroll.sources.csv_files import CsvText
from tillroll.sources.csv_parser import (
    BAD,
    BLANK,
    EVENT_FILE_SCHEMA,
    GOOD,
    ITEM_FILE_SCHEMA,
    FileSchema,
    good_rows,
    parse_lines,
)


def _join_file_counts(text: CsvText, *count_dfs: DataFrame) -> DataFrame:
    """Combine the columns of all ``count_dfs`` into one row per file, filling missing counts with 0."""
    combined_df = union_all([text.files(), *count_dfs], fill_missing=True)
    return combined_df.groupBy("file_path").agg(
        *(total(name).alias(name) for name in combined_df.columns[1:])
    )


def line_counts(text: CsvText) -> DataFrame:
    """Count each file's ``csv_lines``, excluding the header, without parsing them."""
    return _join_file_counts(
        text, text.lines.select("file_path", lit(1).alias("csv_lines"))
    )


def reconcile_lines(text: CsvText, schema: FileSchema) -> DataFrame:
    """Compare each file's physical line count with its blank, invalid and valid line counts."""
    status_flags_df = parse_lines(text, schema).select(
        "file_path",
        *(
            (col("status") == status).cast("int").alias(f"{status}_lines")
            for status in (BLANK, BAD, GOOD)
        ),
    )
    counts_df = _join_file_counts(text, line_counts(text), status_flags_df)
    return counts_df.withColumn("counts_match", col("good_lines") == col("csv_lines"))


def session_spellings(text: CsvText) -> DataFrame:
    """Count the valid event lines and distinct raw UUID representations for each session."""

    def validate_raw_uuid(raw_value: Column) -> Column:
        return when(parse_uuid(raw_value).isNotNull(), raw_value)

    return (
        good_rows(
            parse_lines(text, {**EVENT_FILE_SCHEMA, "user_session": validate_raw_uuid})
        )
        .filter(isnotnull("user_session"))
        .groupBy(col("user_session").alias("spelling"))
        .count()
        .groupBy(parse_uuid(col("spelling")).alias("user_session"))
        .agg(F.sum("count").alias("line_count"), count("*").alias("spellings"))
    )


def reconcile_pipeline_rows(event_files: CsvText, item_file: CsvText) -> DataFrame:
    """Reconcile each event file's row counts across validation, deduplication and enrichment.

    The files are deduplicated together. Among exact duplicates, the row with the lowest line ID is kept.
    """
    parsed_df = materialize(
        parse_lines(event_files, EVENT_FILE_SCHEMA).select(
            "line_id", "file_path", "status", "record.*"
        )
    )
    is_valid = col("status") == GOOD
    validation_counts_df = parsed_df.groupBy("file_path").agg(
        count("*").alias("csv_lines"), count_if(~is_valid).alias("unloaded_lines")
    )
    kept_counts_df = (
        deduplicate(
            parsed_df.filter(is_valid).select(*EVENT_COLUMNS, "line_id", "file_path")
        )
        .groupBy("file_path", "product_id")
        .agg(count("*").alias("kept_rows"))
        .join(
            product_listings(good_rows(parse_lines(item_file, ITEM_FILE_SCHEMA))),
            "product_id",
            "left",
        )
        .select(
            "file_path",
            "kept_rows",
            when(col("categorized"), col("kept_rows")).alias("categorized_rows"),
        )
    )
    removed_count = col("csv_lines") - col("unloaded_lines") - col("kept_rows")
    return _join_file_counts(event_files, validation_counts_df, kept_counts_df).select(
        "file_path",
        "csv_lines",
        "unloaded_lines",
        removed_count.alias("removed_rows"),
        "kept_rows",
        "categorized_rows",
    )
