"""Constants and helpers for locating query inputs in a dataset."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.dataset import MONTHLY_TABLES, TABLE_SCHEMAS, ShopData
from tillroll.sources.landing import LandingArchive

MONTHS = tuple(MONTHLY_TABLES)

EVENT_FOLDER = "customer"
MONTHLY_FILES = (
    "data_2022_oct.csv",
    "data_2022_nov.csv",
    "data_2022_dec.csv",
    "data_2023_jan.csv",
)
ITEM_CSV = "item/item.csv"
ITEM_DETAILS_CSV = "item/item_details.csv"

# Train/test cutoff: models are trained on events before this timestamp and evaluated on the rest.
TRAINING_END = datetime(2023, 1, 1, tzinfo=UTC)


def landing_archive(spark: SparkSession, data_dir: str) -> LandingArchive:
    data = ShopData(spark, data_dir)
    return LandingArchive(data.table("landing_files"), data.table("landing_lines"))


def create_shop_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Register the monthly tables and the catalog (as ``items``) in a new scratch warehouse, without copying data."""
    data = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for name, source in {
        **{month: month for month in MONTHS},
        "items": "item_catalog",
    }.items():
        warehouse.attach(name, data.path(source), TABLE_SCHEMAS[source])
    return warehouse
