"""A landing directory archived as two tables: one with a row per file, the other with a row per line."""

from collections.abc import Sequence
from functools import cached_property
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_first, col

from tillroll.filesystem import FileSystem
from tillroll.frames import create_local_df
from tillroll.scratch import create_scratch_folder
from tillroll.sources.csv_files import (
    CSV_SUFFIX,
    CsvText,
    parse_header,
    list_part_files,
)


class LandingArchive:
    """Reads archived files in place, or restores them to the file system.

    ``files`` has ``file_path`` and ``header_line``; ``lines`` has ``line_id``, ``file_path`` and
    ``line_text``. Lines whose path is not in ``files`` are ignored.
    """

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.spark = lines.sparkSession
        self._files = files
        self._lines = lines

    @cached_property
    def header_lines(self) -> dict[str, str]:
        """The header line of every archived file, keyed by path."""
        return dict(sorted(self._files.select("file_path", "header_line").collect()))

    def csv_files(self, folder: str) -> list[str]:
        """List the files directly in ``folder`` with a ``.csv`` suffix (case-sensitive)."""
        return [
            path
            for path in self.header_lines
            if dirname(path) == folder and path.endswith(CSV_SUFFIX)
        ]

    def text(self, paths: Sequence[str]) -> CsvText:
        """Return the headers and lines of ``paths``, skipping missing files and preserving line IDs."""
        headers = {
            path: parse_header(self.header_lines[path])
            for path in paths
            if path in self.header_lines
        }
        return CsvText(headers, self._lines.filter(col("file_path").isin(*headers)))

    def restore(self, *selected_paths: str) -> str:
        """Restore the selected files and directories to a new scratch directory and return its path.

        Tasks write in parallel, so a file too large for one task is restored as a directory of part files.
        """
        spark = self.spark
        paths = [
            p
            for p in self.header_lines
            if any(p == s or p.startswith(f"{s}/") for s in selected_paths)
        ]
        for path in paths:
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"not a plain relative path: {path!r}")

        fs = FileSystem(spark)
        scratch_dir = create_scratch_folder(spark)
        root = f"{scratch_dir}/landing"
        for selected_path in selected_paths:
            is_file = selected_path in self.header_lines or selected_path.endswith(
                CSV_SUFFIX
            )
            fs.make_folder(
                f"{root}/{dirname(selected_path) if is_file else selected_path}"
            )
        if not paths:
            return root

        headers_df = create_local_df(
            spark,
            (
                (file_no, path, self.header_lines[path])
                for file_no, path in enumerate(paths)
            ),
            "file_no int, file_path string, line_text string",
        )
        sort_order = [asc("file_no"), asc_nulls_first("line_id")]
        (
            self.text(paths)
            .lines.join(headers_df.drop("line_text"), "file_path")
            .unionByName(headers_df, allowMissingColumns=True)
            .orderBy(*sort_order)
            .select("file_no", "line_text")
            .write.partitionBy("file_no")
            .text(f"{scratch_dir}/pieces", compression="none")
        )
        for file_no, path in enumerate(paths):
            partition_dir = f"{scratch_dir}/pieces/file_no={file_no}"
            part_files = list_part_files(fs, partition_dir)
            fs.move(
                part_files[0] if len(part_files) == 1 else partition_dir,
                f"{root}/{path}",
            )
        return root

    def restore_file(self, path: str) -> str:
        """Restore one file and return its destination path, even if the file is not in the archive."""
        return f"{self.restore(path)}/{path}"
