"""Streaming ingestion of CSV files from a landing directory."""

from collections.abc import Iterable, Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.filesystem import FileSystem, escape_glob
from tillroll.scratch import scratch_scope
from tillroll.sinks.warehouse import Warehouse, to_table_name
from tillroll.sources.csv_files import CSV_SUFFIX, list_part_files, read_text
from tillroll.sources.csv_parser import (
    EVENT_FILE_SCHEMA,
    FileSchema,
    bad_lines,
    good_rows,
    parse_lines,
    build_quarantine_rows,
    source_name,
)
from tillroll.streaming.feed import StreamOptions, start_foreach_batch

FILES_PER_BATCH = 100


def start_file_ingest(
    folder: str,
    options: StreamOptions,
    warehouse: Warehouse,
    table: str,
    schema: FileSchema = EVENT_FILE_SCHEMA,
) -> StreamingQuery:
    """Append the valid lines of each new CSV to ``table`` and the invalid ones to ``<table>_quarantine``.

    Files must land atomically, via a rename. The stream itself carries only file paths. Each batch is
    then read like any other set of files: split across tasks, with each file parsed using its own header.
    A file without a header line is recorded in the quarantine table and does not fail the stream.

    Spark's file source skips files that are empty or whose names start with ``_`` or ``.``. These are checked
    for at startup and on every batch, and each is appended as a separate batch named after the file.
    """
    spark = warehouse.spark
    quarantine_table = f"{table}_quarantine"
    fs = FileSystem(spark)
    folder, processed_paths = fs.existing(folder), set()

    empty_df = parse_lines(read_text(spark, []), schema)
    warehouse.ensure_batched(table, good_rows(empty_df, source_name()))
    warehouse.ensure_batched(quarantine_table, bad_lines(empty_df))

    def ingest_files(paths: Sequence[str], batch_name: str) -> None:
        csv_text = read_text(spark, paths, skip_unreadable=True)
        parsed_df = parse_lines(csv_text, schema).persist()
        try:
            warehouse.append_batch(
                quarantine_table, build_quarantine_rows(csv_text, parsed_df), batch_name
            )
            warehouse.append_batch(
                table, good_rows(parsed_df, source_name()), batch_name
            )
        finally:
            parsed_df.unpersist()

    def ingest_skipped_files() -> None:
        for entry in fs.list(folder):
            path = f"{folder}/{entry.name}"
            batch_name = f"file-{to_table_name(entry.name)}"
            is_skipped = _is_hidden(path) or not (entry.is_folder or entry.size)
            if (
                is_skipped
                and path.endswith(CSV_SUFFIX)
                and path not in processed_paths
                and list_part_files(fs, path)
            ):
                if not warehouse.has_batch(table, batch_name):
                    ingest_files([path], batch_name)
                processed_paths.add(path)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if paths := _resolve_landed_files(
            fs, folder, (row.path for row in batch_df.dropna().collect())
        ):
            ingest_files(paths, batch_name)
        ingest_skipped_files()

    with scratch_scope():
        ingest_skipped_files()
    paths_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        # Moved files keep their modification time, and by default Spark ignores files older than a week.
        .option("maxFileAge", "36500d")
        .load(escape_glob(folder), recursiveFileLookup=True)
        .select("path")
    )
    # The rate source forces a batch on every trigger, even when the file source finds no new files.
    rate_df = (
        spark.readStream.format("rate")
        .load(rowsPerSecond=1, numPartitions=1)
        .select(lit(None).cast("string"))
    )
    return start_foreach_batch(paths_df.union(rate_df), options, process_batch)


def _is_hidden(path: str) -> bool:
    return basename(path).startswith(("_", "."))


def _resolve_landed_files(
    fs: FileSystem, folder: str, source_paths: Iterable[str]
) -> list[str]:
    """Resolve ``source_paths`` to the CSVs to ingest. A multipart CSV is matched only by its first part file."""

    def is_csv(path: str) -> bool:
        return (
            dirname(path) == folder
            and path.endswith(CSV_SUFFIX)
            and not _is_hidden(path)
        )

    source_paths = set(source_paths)
    parent_dirs = filter(is_csv, set(map(dirname, source_paths)))
    multipart_paths = (
        parent
        for parent in parent_dirs
        if source_paths.intersection(list_part_files(fs, parent)[:1])
    )
    return sorted({*filter(is_csv, source_paths), *multipart_paths})
