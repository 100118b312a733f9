"""File operations on any storage that Spark can read (local, HDFS, object stores)."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from posixpath import basename

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int


class FileSystem:
    """A thin wrapper around the Hadoop FileSystem calls used by the jobs."""

    def __init__(self, spark: SparkSession):
        # Every JVM call is a round trip, so cache class lookups and recently resolved paths.
        self._hadoop = cache(
            lambda name: getattr(spark._jvm, f"org.apache.hadoop.{name}")
        )
        self._resolve = lru_cache(maxsize=128)(self._locate)
        self._path = self._hadoop("fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        # LocalFileSystem cannot build the checksum file path for a name containing a colon.
        if ":" in basename(path) and fs.getScheme() == "file":
            fs = (
                self._hadoop("fs.FileSystem")
                .getLocal(self._configuration)
                .getRawFileSystem()
            )
        return fs, hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the URI-encoded absolute path, matching ``_metadata.file_path``."""
        return self._path(self.absolute(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def existing(self, path: str) -> str:
        """Return the absolute path, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(f"no such file or folder: {path}")
        return self.absolute(path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isDirectory(hadoop_path)

    def list(self, directory: str) -> list[DirectoryEntry]:
        """List ``directory`` non-recursively, sorted by name. Raise ``FileNotFoundError`` if it is missing."""
        if not self.is_folder(directory):
            raise FileNotFoundError(f"no such folder: {directory}")
        fs, hadoop_path = self._resolve(directory)
        entries = (
            DirectoryEntry(s.getPath().getName(), s.isDirectory(), s.getLen())
            for s in fs.listStatus(hadoop_path)
        )
        return sorted(entries, key=lambda entry: entry.name)

    def last_change(self, path: str) -> tuple[int, int]:
        """Return the modification time and total size in bytes of a file or directory."""
        fs, hadoop_path = self._resolve(path)
        return (
            fs.getFileStatus(hadoop_path).getModificationTime(),
            fs.getContentSummary(hadoop_path).getLength(),
        )

    def first_line(self, path: str) -> bytes | None:
        """Return the bytes before the first line feed, or None if the file is empty."""
        fs, hadoop_path = self._resolve(path)
        reader = self._hadoop("util.LineReader")(fs.open(hadoop_path), b"\n")
        try:
            line = self._hadoop("io.Text")()
            return bytes(line.copyBytes()) if reader.readLine(line) else None
        finally:
            reader.close()

    def copy(self, source: str, target: str) -> None:
        self._hadoop("fs.FileUtil").copy(
            *self._resolve(source), *self._resolve(target), False, self._configuration
        )

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._resolve(directory)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {directory}")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def make_temporary_folder(self, directory: str) -> Callable[[], object]:
        """Create a new directory that is deleted on application exit, and return a callback to delete it earlier."""
        fs, hadoop_path = self._resolve(directory)
        if fs.exists(hadoop_path):
            raise FileExistsError(directory)
        self.make_folder(directory)
        fs.deleteOnExit(hadoop_path)
        return lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(
            hadoop_path
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
