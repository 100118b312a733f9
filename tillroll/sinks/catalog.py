"""Spark catalog operations that back the warehouse, scoped to a single database."""

import json
import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillroll import settings
from tillroll.frames import sql_string_literal, quoted

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9_]+")
_SAFE_PATH_PATTERN = re.compile(r"[A-Za-z0-9_:/.=@-]+")


class Catalog:
    """Manages Parquet tables with at most one partition column and JSON-encoded table properties."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self._spark = spark
        self._database = quoted(database)
        location_clause = (
            f" LOCATION {sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}{location_clause}")

    def qualified(self, name: str) -> str:
        if not _SAFE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a table name has only lower-case letters, digits and _: {name!r}"
            )
        return f"{self._database}.{quoted(name)}"

    def exists(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.qualified(name))

    def tables(self) -> list[str]:
        tables = self._spark.sql(f"SHOW TABLES IN {self._database}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def read(self, name: str) -> DataFrame:
        self._spark.catalog.refreshTable(self.qualified(name))
        return self._spark.table(self.qualified(name))

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None,
        properties: Mapping,
    ) -> None:
        clauses = [
            f"CREATE TABLE {self.qualified(name)} ({schema.toNullable().toDDL()}) USING parquet"
        ]
        codec_option = (
            f"compression {sql_string_literal(settings.get_parquet_codec(self._spark))}"
        )
        if partition_by:
            # Without dynamic overwrite mode, overwriting one partition would truncate all the others.
            clauses.append(
                f"OPTIONS ({codec_option}, partitionOverwriteMode 'dynamic')"
            )
            clauses.append(f"PARTITIONED BY ({quoted(partition_by)})")
        else:
            clauses.append(f"OPTIONS ({codec_option})")
        if properties:
            clauses.append(_properties_clause(properties))
        self._spark.sql(" ".join(clauses))

    def create_external(self, name: str, location: str, schema: str | None) -> None:
        columns = f"({schema})" if schema else ""
        self._spark.sql(
            f"CREATE TABLE {self.qualified(name)} {columns} USING parquet LOCATION {sql_string_literal(location)}"
        )

    def in_column_order(self, name: str, df: DataFrame) -> DataFrame:
        """Reorder the columns of ``df`` to match the table. Raise if any are missing or extra."""
        columns = self._spark.table(self.qualified(name)).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(
                f"{name} has the columns {columns}, but the new rows have {df.columns}"
            )
        return df.select(*map(quoted, columns))

    def insert(self, name: str, df: DataFrame, *, overwrite: bool = False) -> None:
        """Insert ``df`` into the table, matching columns by name."""
        self.in_column_order(name, df).write.insertInto(self.qualified(name), overwrite)

    def rename(self, name: str, new_name: str) -> None:
        self._alter(name, f"RENAME TO {self.qualified(new_name)}")
        # Spark's in-memory catalog loses a renamed table's partitions if their path needs URI escaping.
        if self.is_partitioned(new_name) and not _SAFE_PATH_PATTERN.fullmatch(
            self.location(new_name)
        ):
            self._spark.sql(f"REPAIR TABLE {self.qualified(new_name)} SYNC PARTITIONS")

    def drop(self, name: str) -> None:
        if self.exists(name):
            self._spark.sql(f"DROP TABLE {self.qualified(name)}")

    def drop_database(self) -> None:
        self._spark.sql(f"DROP DATABASE IF EXISTS {self._database} CASCADE")

    def add_missing_columns(self, name: str, like: str) -> None:
        """Add any missing columns from the table ``like``. Existing files are unchanged and read them as null."""
        current_schema, target_schema = (
            self._spark.table(self.qualified(table)).schema for table in (name, like)
        )
        if missing := [
            column
            for column in target_schema
            if column.name not in current_schema.names
        ]:
            self._alter(name, f"ADD COLUMNS ({StructType(missing).toDDL()})")

    def location(self, name: str) -> str:
        return self._description(name)["Location"]

    def external_location(self, name: str) -> str | None:
        """Return the location of an external table, or None for a managed table."""
        description = self._description(name)
        return None if description["Type"] == "MANAGED" else description["Location"]

    def get_property(self, name: str, key: str) -> dict:
        return json.loads(self._properties(name).get(key, "{}"))

    def set_property(self, name: str, key: str, value: Mapping) -> None:
        self._alter(name, f"SET {_properties_clause({key: value})}")

    def is_partitioned(self, name: str) -> bool:
        """Return whether the table was created by :meth:`create` with a partition column."""
        return self._properties(name).get("option.partitionOverwriteMode") == "dynamic"

    def partition_column(self, name: str) -> str | None:
        return (
            self._spark.table(self.qualified(name)).columns[-1]
            if self.is_partitioned(name)
            else None
        )

    def partition_folders(self, name: str) -> dict[str, str]:
        """Map each partition value, as a string, to its folder name."""
        partitions = self._spark.sql(
            f"SHOW PARTITIONS {self.qualified(name)}"
        ).collect()
        return {unquote(folder.partition("=")[2]): folder for (folder,) in partitions}

    def has_partition(self, name: str, column: str, value: str) -> bool:
        return bool(
            self._spark.sql(
                f"SHOW PARTITIONS {self.qualified(name)} {_partition_clause(column, value)}"
            ).collect()
        )

    def add_partitions(self, name: str, column: str, values: Iterable[str]) -> None:
        if partition_specs := " ".join(
            _partition_clause(column, value) for value in values
        ):
            self._alter(name, f"ADD IF NOT EXISTS {partition_specs}")

    def drop_partitions(self, name: str, column: str, values: Iterable[str]) -> None:
        if partition_specs := ", ".join(
            _partition_clause(column, value) for value in values
        ):
            self._alter(name, f"DROP IF EXISTS {partition_specs}")

    def _alter(self, name: str, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.qualified(name)} {clause}")

    def _properties(self, name: str) -> dict[str, str]:
        return dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def _description(self, name: str) -> dict[str, str]:
        rows = self._spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)}").collect()
        return {row.col_name: row.data_type for row in rows}


def partition_name(column: str) -> Column:
    """Return each row's partition value as a string, matching the keys of :meth:`Catalog.partition_folders`."""
    return coalesce(col(column).cast("string"), lit(_NULL_PARTITION))


def _partition_clause(column: str, value: str) -> str:
    return f"PARTITION ({quoted(column)} = {sql_string_literal(value)})"


def _properties_clause(properties: Mapping) -> str:
    pairs = (
        f"{sql_string_literal(key)} = {sql_string_literal(json.dumps(value))}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"
