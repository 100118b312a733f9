"""The shop dataset: a directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import (
    ARRIVAL_SCHEMA,
    EVENT_SCHEMA,
    ITEM_SCHEMA,
    ITEM_UPDATE_SCHEMA,
)

# Maps each monthly event table to the month in which its rows arrived.
MONTHLY_TABLES = {
    "events_2022_oct": date(2022, 10, 1),
    "events_2022_nov": date(2022, 11, 1),
    "events_2022_dec": date(2022, 12, 1),
    "events_2023_jan": date(2023, 1, 1),
}

TABLE_SCHEMAS = {
    **dict.fromkeys(MONTHLY_TABLES, EVENT_SCHEMA),
    "event_arrivals": ARRIVAL_SCHEMA,
    "item_catalog": ITEM_SCHEMA,
    "item_updates": ITEM_UPDATE_SCHEMA,
    "landing_files": "file_path string, header_line string",
    "landing_lines": "line_id bigint, file_path string, line_text string",
}


@dataclass(frozen=True)
class ShopData:
    """Reads the tables in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def months(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in MONTHLY_TABLES}

    def events(self) -> DataFrame:
        """Read all monthly event tables in a single scan."""
        return self.spark.read.schema(EVENT_SCHEMA).parquet(
            *map(self.path, MONTHLY_TABLES)
        )

    def arrivals(self) -> DataFrame:
        return self.table("event_arrivals")

    def catalog(self) -> DataFrame:
        return self.table("item_catalog")

    def updates(self) -> DataFrame:
        return self.table("item_updates")
