"""Discover CSV files and read them as physical lines, splitting each file across tasks.

An input is usually a single file. One that is too large to be written by a single task may instead be
a folder ``name.csv`` of ``part-<number>`` files, which are treated as one file concatenated in order.
"""

import logging
import re
import zlib
from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    raise_error,
    row_number,
)

from tillroll import settings
from tillroll.errors import RefusedFileError
from tillroll.filesystem import FileSystem, escape_glob
from tillroll.frames import create_local_df
from tillroll.scratch import create_scratch_folder

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"
CONCURRENT_OPENS = 16

_PART_NUMBER_PATTERN = "^part-([0-9]{1,9})"
_HEADER_FIELD_PATTERN = re.compile(r',(?:"((?:[^"]|"")*+)"(?=,|\Z)|([^,]*))')
_LINE_SCHEMA = "file_path string, line_id decimal(38,0), line_text string"
_PART_FILE_SCHEMA = (
    "uri string, piece_no int, file_path string, crlf boolean, header_crc bigint"
)
_ROW_INDEX_MASK = (
    2**33 - 1
)  # The bits of monotonically_increasing_id() that count rows within a task.


@dataclass(frozen=True)
class CsvText:
    """The unparsed contents of a set of CSV files.

    ``headers`` maps each path to its column names. ``lines`` has one row per non-header line, with
    its ``file_path``, a ``line_id`` that sorts in file order, and ``line_text`` without the line ending.
    ``unreadable`` maps each path that could not be opened to its error message.
    """

    headers: Mapping[str, tuple[str, ...]]
    lines: DataFrame
    unreadable: Mapping[str, str] = field(default_factory=dict)

    def files(self) -> DataFrame:
        """Return one ``file_path`` row per file, so reports can include files with no data lines."""
        return create_local_df(
            self.lines.sparkSession, zip(self.headers), "file_path string"
        )


@dataclass(frozen=True)
class _OpenFile:
    """A file's header line and the paths of the part files for Spark to read, keyed by URI."""

    header: bytes
    pieces: Mapping[str, str]


def stem(path: str) -> str:
    """Return the file name without its folder or extension."""
    return basename(path.rstrip("/")).rsplit(".", 1)[0]


def parse_header(header_line: str) -> tuple[str, ...]:
    stripped = header_line.removeprefix(BOM_UTF8.decode()).removesuffix("\r")
    return tuple(
        quoted.replace('""', '"') or unquoted
        for quoted, unquoted in _HEADER_FIELD_PATTERN.findall(f",{stripped}")
    )


def is_hidden_from_spark(path: str) -> bool:
    """Return whether Spark's readers would skip or fail to open the file because of its name."""
    return bool(re.search("^[_.]|:", basename(path)))


def list_part_files(files: FileSystem, path: str) -> list[str]:
    """List the physical files that make up ``path``, in order. Return an empty list if it is missing."""
    if not files.is_folder(path):
        return [path] if files.exists(path) else []
    part_names = {}
    for entry in files.list(path):
        if not entry.is_folder and (
            match := re.match(_PART_NUMBER_PATTERN, entry.name)
        ):
            if part_names.setdefault(int(match[1]), entry.name) != entry.name:
                raise RefusedFileError(
                    f"{path} has two pieces with the number {match[1]}"
                )
    return [f"{path}/{part_names[number]}" for number in sorted(part_names)]


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the ``.csv`` files directly in ``folder``. The extension is case-sensitive."""
    files, folder = FileSystem(spark), folder.rstrip("/")
    return [
        f"{folder}/{entry.name}"
        for entry in files.list(folder)
        if entry.name.endswith(CSV_SUFFIX)
        and (not entry.is_folder or list_part_files(files, f"{folder}/{entry.name}"))
    ]


def read_text(
    spark: SparkSession, paths: Sequence[str], *, skip_unreadable: bool = False
) -> CsvText:
    """Open the files at ``paths`` concurrently. Only the headers are read eagerly.

    Lines end in LF, or in CRLF if the file's header does. A file whose name is hidden from Spark
    is read from a copy in scratch space. A file that is missing or has no header line raises
    ``RefusedFileError`` or, with ``skip_unreadable``, is reported as unreadable.
    """
    files = FileSystem(spark)
    scratch_folder = (
        create_scratch_folder(spark) if any(map(is_hidden_from_spark, paths)) else None
    )
    with ThreadPoolExecutor(CONCURRENT_OPENS) as pool:
        futures = {
            path: pool.submit(_open_file, files, path, f"{scratch_folder}/{i}")
            for i, path in enumerate(paths)
        }

    opened, unreadable = {}, {}
    for path, future in futures.items():
        try:
            opened[path] = future.result()
        except RefusedFileError as error:
            if not skip_unreadable:
                raise
            log.warning("%s", error)
            unreadable[path] = str(error)
    headers = {
        path: parse_header(file.header.decode(errors="replace"))
        for path, file in opened.items()
    }
    return CsvText(
        headers,
        (
            _scan_lines(spark, opened)
            if opened
            else create_local_df(spark, [], _LINE_SCHEMA)
        ),
        unreadable,
    )


def read_folder(spark: SparkSession, folder: str) -> CsvText:
    """Open all CSV files in ``folder``, reporting and skipping any that are unreadable."""
    return read_text(spark, list_csv_files(spark, folder), skip_unreadable=True)


def _open_file(files: FileSystem, path: str, copy: str) -> _OpenFile:
    parts = list_part_files(files, path)
    if not parts:
        raise RefusedFileError(f"{path} does not exist")
    header = files.first_line(parts[0])
    if header is None or b"\r" in header[:-1]:
        raise RefusedFileError(f"{path} does not start with a header line")
    if is_hidden_from_spark(parts[0]):
        files.copy(path, copy)
        parts = [copy]
    return _OpenFile(
        header.removeprefix(BOM_UTF8), {files.uri(part): part for part in parts}
    )


def _scan_lines(spark: SparkSession, opened: Mapping[str, _OpenFile]) -> DataFrame:
    """Read the lines of all files with a query plan whose size is independent of the file count.

    Headers are dropped by position, because a data line may have the same text. A task may read several files
    and cannot tell where each begins, so the few lines matching their file's header are ranked to find the first.
    """
    part_rows = []
    for path, file in opened.items():
        for part_index, uri in enumerate(file.pieces):
            checksum = -1 if part_index else zlib.crc32(file.header)
            part_rows.append(
                (uri, len(part_rows), path, file.header.endswith(b"\r"), checksum)
            )
    part_paths = [
        escape_glob(part) for file in opened.values() for part in file.pieces.values()
    ]
    # Cap listing parallelism, or Spark would launch one task per file just to get its size.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": settings.get_parallelism(
            spark
        )
    }
    with settings.overridden(spark, listing_conf if len(opened) > 1 else {}):
        raw_df = spark.read.text(part_paths, lineSep="\n")
    lines = raw_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS row",
        "value",
    )

    if len(part_rows) == 1:
        constants = dict(
            zip(("piece_no", "file_path", "crlf"), map(lit, part_rows[0][1:]))
        )
        lines = lines.filter("split_start > 0 OR row > 0").withColumns(constants)
    else:
        lines = lines.join(
            broadcast(create_local_df(spark, part_rows, _PART_FILE_SCHEMA)),
            "uri",
            "left",
        )
        unknown_file_error = raise_error(
            concat(lit("read a file that was not opened: "), "uri")
        )
        matches_header = (col("split_start") == 0) & (
            crc32("value") == coalesce("header_crc", unknown_file_error)
        )
        match_rank = row_number().over(Window.partitionBy("uri").orderBy("row"))
        non_header_matches = (
            lines.filter(matches_header)
            .withColumn("nth", match_rank)
            .filter("nth > 1")
            .drop("nth")
        )
        lines = lines.filter(~matches_header).unionByName(non_header_matches)
    split_id_expr = f"CAST(piece_no AS decimal(9, 0)) * {10**15} + split_start"
    return lines.selectExpr(
        "file_path",
        f"CAST(({split_id_expr}) * {10**10} + row AS decimal(38, 0)) AS line_id",
        r"if(crlf AND endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
