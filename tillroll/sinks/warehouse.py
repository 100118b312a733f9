"""Parquet tables with atomic writes, stored in one database of the Spark catalog.

Plain Parquet tables have no transactions, so a replacement goes through two intermediate table names:

1. Stage: write the new rows to ``<name>__staged`` for optional validation. A crash here changes nothing.
2. Commit: rename that table to ``<name>__ready``. This single rename is the commit point.
3. Publish: replace the live table with the ready table. This is safe to retry after a crash.

:meth:`Warehouse.recover` drops a staged table and publishes a ready one; every write calls it first.
A table supports one writer at a time, and :meth:`Warehouse.read` raises while step 3 is in progress.
A job with expensive output can mark its staged rows as written and resume at validation after a crash.

Small changes to a large partitioned table can be buffered in ``<name>__pending`` to avoid write amplification.
:meth:`Warehouse.read` merges them on read, and :meth:`Warehouse.settle` compacts them into the table's files.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll import settings
from tillroll.errors import MissingTableError, UnfinishedTableError
from tillroll.filesystem import FileSystem
from tillroll.operators.changes import apply_changes
from tillroll.operators.skew import Transform
from tillroll.scratch import create_scratch_folder, register_cleanup
from tillroll.sinks.catalog import Catalog, partition_name

STAGED = "__staged"
READY = "__ready"
PENDING = "__pending"
BACKUP = "_old"

# Key in the table notes that lists the sort columns of a partitioned table's files.
SORTED_BY = "sorted_by"

_BATCH = "tillroll_batch"
_FIRST_BATCH = "before-all-batches"
_APPENDED = "appended_batches"
_LAST_FOLDED = "last_folded_batches"
_NOTES = "tillroll.notes"
_PUBLICATION = "tillroll.publication"
_WRITTEN = "tillroll.written"


@dataclass(frozen=True)
class _PublishPlan:
    """Options for publishing a ready table, stored with it so a later run can finish an interrupted publish."""

    keep_backup: bool = False
    is_roll_back: bool = False
    keep_as_first_batch: bool = False
    partition_column: str | None = None
    partitions: Sequence[str] = ()
    adds_files: bool = False
    folds_pending: bool = False


def to_table_name(label: str) -> str:
    """Convert any string, such as a file stem, to a valid table name. Distinct inputs get distinct names."""
    sanitized = "_".join(re.findall(r"[a-z0-9]+", label.lower()))
    if sanitized and sanitized == label:
        return label
    return f"{sanitized or 'table'}_{hashlib.sha256(label.encode()).hexdigest()[:8]}"


def repartition_for_write(
    df: DataFrame, partition_by: str, *sort_columns: str
) -> DataFrame:
    """Rebalance rows so each task writes few partitions. Large partitions are still split across tasks.

    Sorting files by ``sort_columns`` lets filters on those columns skip most Parquet pages.
    """
    return df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_columns
    )


class Warehouse:
    """Manages the tables of one database, which is created if it does not exist.

    A table can have *notes*: key-value metadata that is committed atomically with its rows, and that
    a restarted job can use as a checkpoint.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self._files = FileSystem(spark)
        self.catalog = Catalog(
            spark, database, location and self._files.absolute(location)
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that is dropped when the application or enclosing scratch scope ends."""
        warehouse = cls(
            spark,
            f"tillroll_{uuid.uuid4().hex}",
            f"{create_scratch_folder(spark)}/tables",
        )
        register_cleanup(warehouse.catalog.drop_database)
        return warehouse

    def exists(self, name: str) -> bool:
        return self.catalog.exists(name)

    def tables(self) -> list[str]:
        return self.catalog.tables()

    def require(self, *names: str) -> None:
        """Raise if any of the tables is missing or has an unfinished publish."""
        if unfinished := [name for name in names if self.exists(name + READY)]:
            raise UnfinishedTableError(
                f"being replaced, or in need of recovery: {', '.join(unfinished)}"
            )
        if missing := [name for name in names if not self.exists(name)]:
            raise MissingTableError(f"missing in {self.database}: {', '.join(missing)}")

    def read(self, name: str, row_filter: Transform = lambda df: df) -> DataFrame:
        """Read the table with pending changes applied. Call this again after the table changes.

        ``row_filter`` runs before the changes are merged, so excluded rows are not shuffled.
        """
        self.require(name)
        base_df = row_filter(self.catalog.read(name).drop(_BATCH))
        return (
            apply_changes(base_df, self.read(name + PENDING, row_filter))
            if self.exists(name + PENDING)
            else base_df
        )

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read the tables into a dict keyed by name. If any are missing, the error lists them all."""
        self.require(*names)
        return {name: self.read(name) for name in names}

    def versions(self, names: Sequence[str]) -> list[str]:
        """Return a sorted ``name@hash`` fingerprint per table that changes when its rows do. No data is read."""

        def get_version(name: str) -> str:
            tables = filter(self.exists, (name, name + PENDING))
            input_files = sorted(
                file
                for table in tables
                for file in self.catalog.read(table).inputFiles()
            )
            # Spark never reuses a file name, but the writer of an external table might.
            modified_at = (
                location := self.catalog.external_location(name)
            ) and self._files.last_change(location)
            return f"{name}@{hashlib.sha256(repr((input_files, modified_at)).encode()).hexdigest()[:16]}"

        return sorted(map(get_version, names))

    def has_batch(self, name: str, batch_id: str) -> bool:
        """Return whether the batch was appended, is pending, or was part of the latest compaction."""
        notes = self.notes(name)
        if batch_id in (*notes.get(_APPENDED, ()), *notes.get(_LAST_FOLDED, ())):
            return True
        table = name + PENDING if self.exists(name + PENDING) else name
        return self.catalog.partition_column(
            table
        ) == _BATCH and self.catalog.has_partition(table, _BATCH, batch_id)

    def partitions(self, name: str) -> list[str]:
        """Return the table's partition values as strings. No data is read."""
        return list(self.catalog.partition_folders(name))

    def notes(self, name: str) -> dict:
        return self.catalog.get_property(name, _NOTES)

    def attach(self, name: str, path: str, schema: str | None = None) -> None:
        """Register existing Parquet data as an external table. Replacing the table leaves those files intact."""
        self.catalog.create_external(name, self._files.existing(path), schema)

    def ensure(
        self, name: str, like: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create an empty table with the schema of ``like``, unless the table exists."""
        self.recover(name)
        if not self.exists(name):
            self.catalog.create(name, like.schema, partition_by, {})

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Create or replace the table with ``df`` and return the stored table."""
        with self.replacing(name, df, partition_by=partition_by, notes=notes):
            pass
        return self.read(name)

    def replacing(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        keep_backup: bool = False,
        notes: Mapping | None = None,
    ) -> AbstractContextManager[DataFrame]:
        """Stage ``df`` for validation in a ``with`` block, and publish it unless the block raises.

        ``df`` may be derived from the table itself. With ``keep_backup``, the replaced version
        becomes ``<name>_old``, overwriting any previous backup.
        """
        return self._staging(
            name, df, partition_by, notes or {}, _PublishPlan(keep_backup=keep_backup)
        )

    def rewriting(
        self,
        name: str,
        df: DataFrame,
        *,
        keep_backup: bool = False,
        notes: Mapping | None = None,
    ) -> AbstractContextManager[DataFrame]:
        """Like :meth:`replacing`, but preserve the table's partitioning, notes and batch IDs."""
        column = self.catalog.partition_column(name)
        notes = {**self.notes(name), **(notes or {})}
        if column == _BATCH:
            column, notes[_APPENDED] = None, sorted(
                {*notes.get(_APPENDED, ()), *self.partitions(name)}
            )
        elif column:
            df = repartition_for_write(df, column, *notes.get(SORTED_BY, ()))
        return self.replacing(
            name, df, partition_by=column, keep_backup=keep_backup, notes=notes
        )

    def mark_written(self, name: str, progress: Mapping) -> None:
        """Mark the staged rows as complete and save ``progress`` for a restart. Call inside :meth:`rewriting`."""
        self.catalog.set_property(
            name + STAGED,
            _WRITTEN,
            {"made_from": self.versions([name]), "progress": progress},
        )

    def staged_progress(self, name: str) -> dict:
        """Return the progress saved by :meth:`mark_written`; empty if the staged rows are gone or stale."""
        marker = (
            self.catalog.get_property(name + STAGED, _WRITTEN)
            if self.exists(name + STAGED)
            else {}
        )
        return (
            marker["progress"]
            if marker and marker["made_from"] == self.versions([name])
            else {}
        )

    @contextmanager
    def resuming(self, name: str) -> Iterator[DataFrame]:
        """Resume an interrupted :meth:`rewriting` from its staged rows. Requires :meth:`staged_progress`."""
        if not self.staged_progress(name):
            raise MissingTableError(
                f"{name} has no completely written rows to resume with"
            )
        try:
            yield self.catalog.read(name + STAGED)
        except Exception:
            self.catalog.drop(name + STAGED)
            raise
        self.catalog.rename(name + STAGED, name + READY)
        self._publish(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Sequence[str],
        *,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the partitions listed in ``values``, and any others present in ``df``, with ``df``."""
        with self.replacing_partitions(name, df, column, values, notes=notes):
            pass

    def replacing_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Sequence[str],
        *,
        notes: Mapping | None = None,
    ) -> AbstractContextManager[DataFrame]:
        """Like :meth:`replacing`, but for selected partitions of a table written with ``partition_by``."""
        self.recover(name)
        schema = self.read(name).schema
        if self.catalog.partition_column(name) != column:
            raise ValueError(f"{name} is not partitioned by {column}")
        notes = {**self.notes(name), **(notes or {})}
        plan = _PublishPlan(partition_column=column, partitions=values)
        return self._staging(name, df.to(schema), column, notes, plan)

    def ensure_batched(self, name: str, like: DataFrame) -> None:
        """Like :meth:`ensure`, but for :meth:`append_batch`. Existing unpartitioned rows become the first batch."""
        self.ensure(name, like.withColumn(_BATCH, lit("")), _BATCH)
        if self.catalog.is_partitioned(name):
            return
        if self.catalog.external_location(name):
            raise ValueError(
                f"{name} is only attached, so batches cannot be added to it"
            )
        empty_df = self.catalog.read(name).limit(0).withColumn(_BATCH, lit(""))
        with self._staging(
            name,
            empty_df,
            _BATCH,
            self.notes(name),
            _PublishPlan(keep_as_first_batch=True),
        ):
            pass

    def append_batch(self, name: str, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` idempotently, matching columns by name. Return False if the batch already exists.

        The table is created on first use, with one partition per batch. The catalog registers a partition only
        after all its files are written, so appends are atomic even if the job crashes. If the table has its own
        partition column, the batch's files are added to those partitions, as in :meth:`append_widening`.
        """
        self.ensure_batched(name, df)
        if self.has_batch(name, batch_id):
            return False
        if self.catalog.partition_column(name) == _BATCH:
            self.catalog.insert(
                name, df.withColumn(_BATCH, lit(batch_id)), overwrite=True
            )
        else:
            self.append_widening(name, self.catalog.in_column_order(name, df), batch_id)
        return True

    def append_widening(
        self, name: str, df: DataFrame, batch_id: str, *, notes: Mapping | None = None
    ) -> None:
        """Append a new batch to a partitioned or batched table, evolving the schema to include new columns.

        Rows, columns and ``notes`` are committed atomically, and no existing rows are rewritten.
        """
        column = self.catalog.partition_column(name)
        notes = {**self.notes(name), **(notes or {})}
        if column == _BATCH:
            df = df.withColumn(_BATCH, lit(batch_id))
        else:
            notes[_APPENDED] = [*notes.get(_APPENDED, ()), batch_id]
        casts = {
            field.name: col(field.name).cast(field.dataType)
            for field in self.catalog.read(name).schema
        }
        df = df.withColumns(
            {col_name: casts[col_name] for col_name in df.columns if col_name in casts}
        )
        with self._staging(
            name,
            df,
            column,
            notes,
            _PublishPlan(partition_column=column, adds_files=True),
        ):
            pass

    def defer_changes(
        self, name: str, changes: DataFrame, batch_id: str | None = None
    ) -> None:
        """Commit ``diff_rows`` output to a partitioned table of distinct rows without rewriting any partition.

        Pending changes are compacted once the configured number of batches is reached.
        """
        self.append_batch(name + PENDING, changes, batch_id or uuid.uuid4().hex)
        if len(self.partitions(name + PENDING)) >= settings.get_max_pending_batches(
            self.spark
        ):
            self.settle(name)

    def settle(self, name: str) -> None:
        """Recover the table and compact its pending changes into the affected partitions."""
        self.recover(name)
        if not self.exists(name + PENDING):
            return
        column = self.catalog.partition_column(name)
        partition_value = partition_name(column)
        affected = [
            value
            for (value,) in self.read(name + PENDING)
            .select(partition_value)
            .distinct()
            .collect()
        ]
        notes = {**self.notes(name), _LAST_FOLDED: self.partitions(name + PENDING)}
        df = repartition_for_write(
            self.read(name).filter(partition_value.isin(affected)),
            column,
            *notes.get(SORTED_BY, ()),
        )
        plan = _PublishPlan(
            partition_column=column, partitions=affected, folds_pending=True
        )
        with self._staging(name, df, column, notes, plan):
            pass

    def roll_back(self, name: str) -> None:
        """Swap the table with its backup. A second call swaps them back, or finishes an interrupted rollback."""
        is_resuming = self.exists(name + READY) and self._publication(name).is_roll_back
        self.recover(name)
        if is_resuming:
            return
        self.require(name, name + BACKUP)
        self.settle(name)
        rollback_plan = _PublishPlan(keep_backup=True, is_roll_back=True)
        self.catalog.set_property(name + BACKUP, _PUBLICATION, asdict(rollback_plan))
        self.catalog.rename(name + BACKUP, name + READY)
        self._publish(name)

    def recover(self, name: str) -> None:
        """Recover from an interrupted write by dropping any staged table and publishing any ready table."""
        self.catalog.drop(name + STAGED)
        if self.exists(name + READY):
            self._publish(name)

    @contextmanager
    def _staging(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        notes: Mapping,
        plan: _PublishPlan,
    ) -> Iterator[DataFrame]:
        self.recover(name)
        keeps_old_rows = plan.keep_backup or plan.partition_column
        if keeps_old_rows and not plan.folds_pending and self.exists(name + PENDING):
            raise UnfinishedTableError(
                f"{name} has pending changes, which must be settled first"
            )
        staged_table = name + STAGED
        # Register the table before writing any files, so a crash cannot leave orphaned files
        # that the catalog does not track.
        self.catalog.create(
            staged_table,
            df.schema,
            partition_by,
            {_NOTES: notes, _PUBLICATION: asdict(plan)},
        )
        try:
            self.catalog.insert(staged_table, df)
            yield self.catalog.read(staged_table)
        except Exception:
            self.catalog.drop(staged_table)
            raise
        self.catalog.rename(staged_table, name + READY)
        self._publish(name)

    def _publication(self, name: str) -> _PublishPlan:
        return _PublishPlan(**self.catalog.get_property(name + READY, _PUBLICATION))

    def _publish(self, name: str) -> None:
        ready_table = name + READY
        plan = self._publication(name)
        self.catalog.drop(name + PENDING)
        if column := plan.partition_column:
            if plan.adds_files:
                self._move_files(ready_table, name, column)
            else:
                self._move_partitions(ready_table, name, column, plan.partitions)
            self.catalog.set_property(name, _NOTES, self.notes(ready_table))
            self.catalog.drop(ready_table)
            return
        if plan.keep_backup and self.exists(name):
            self.catalog.drop(name + BACKUP)
            self.catalog.rename(name, name + BACKUP)
        if plan.keep_as_first_batch:
            self._move_into_first_batch(name, ready_table)
        self.catalog.drop(name)
        self.catalog.rename(ready_table, name)

    def _move_partitions(
        self, ready_table: str, name: str, column: str, replaced_values: Sequence[str]
    ) -> None:
        """Move partition folders into the live table, skipping any already moved by an interrupted run."""
        source = self.catalog.location(ready_table)
        target = self.catalog.location(name)
        folders = self.catalog.partition_folders(ready_table)
        to_move = {
            value: folder
            for value, folder in folders.items()
            if self._files.exists(f"{source}/{folder}")
        }
        empty_partitions = [value for value in replaced_values if value not in folders]
        self.catalog.drop_partitions(name, column, [*to_move, *empty_partitions])
        for folder in to_move.values():
            self._files.move(f"{source}/{folder}", f"{target}/{folder}")
        self.catalog.add_partitions(name, column, folders)

    def _move_files(self, ready_table: str, name: str, column: str) -> None:
        self.catalog.add_missing_columns(name, like=ready_table)
        source = self.catalog.location(ready_table)
        target = self.catalog.location(name)
        folders = self.catalog.partition_folders(ready_table)
        for folder in folders.values():
            for file in self._files.list(f"{source}/{folder}"):
                self._files.move(
                    f"{source}/{folder}/{file.name}", f"{target}/{folder}/{file.name}"
                )
        self.catalog.add_partitions(name, column, folders)

    def _move_into_first_batch(self, name: str, ready_table: str) -> None:
        folder = f"{self.catalog.location(ready_table)}/{_BATCH}={_FIRST_BATCH}"
        if not self._files.exists(folder):
            self._files.move(self.catalog.location(name), folder)
        self.catalog.add_partitions(ready_table, _BATCH, [_FIRST_BATCH])
