"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import SparkSession

from tillroll.filesystem import FileSystem


class SimulatedCrash(BaseException):
    """Injected failure that bypasses ``except Exception`` handlers, so their cleanup does not run."""


def crash_before_change(change_index: int, job: Callable[[], object]) -> bool:
    """Run ``job`` and crash just before the ALTER TABLE or folder move at zero-based ``change_index``.

    Return whether the crash was triggered.
    """
    remaining_changes = change_index
    original_sql, original_move = SparkSession.sql, FileSystem.move

    def count_down_to_crash() -> None:
        nonlocal remaining_changes
        remaining_changes -= 1
        if remaining_changes < 0:
            raise SimulatedCrash

    def patched_sql(spark: SparkSession, statement: str):
        if statement.startswith("ALTER TABLE"):
            count_down_to_crash()
        return original_sql(spark, statement)

    def patched_move(fs: FileSystem, source: str, target: str) -> None:
        count_down_to_crash()
        original_move(fs, source, target)

    with patch.object(SparkSession, "sql", patched_sql), patch.object(
        FileSystem, "move", patched_move
    ):
        try:
            job()
        except SimulatedCrash:
            return True
    return False
