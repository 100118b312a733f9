"""Export an event table as monthly CSV files for lossless bulk loading into a database.

Nulls are written as empty fields and empty strings as ``""``. Timestamps are UTC with microsecond precision.
An export is written to a hidden staging folder and renamed to ``current`` only after its row count is verified.
The previous export is kept as ``_superseded-<id>`` and is never deleted automatically.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, date_format, lit, substring_index
from pyspark.sql.types import StructType

from tillroll import settings
from tillroll.errors import RowCountError
from tillroll.filesystem import FileSystem, escape_glob
from tillroll.functions.times import utc_month

CURRENT = "current"
MANIFEST = "manifest"
MONTH = "month"
RECORDS_PER_FILE = 2_000_000
OPEN_FILES_PER_TASK = 32

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


@dataclass(frozen=True)
class ExportReport:
    folder: str
    files: int
    table_rows: int
    exported_records: int


def export_csv(events: DataFrame, folder: str) -> ExportReport:
    """Replace ``<folder>/current`` with CSV files partitioned by UTC month of ``event_time``, plus a manifest."""
    spark = events.sparkSession
    fs = FileSystem(events.sparkSession)
    version = uuid.uuid4().hex
    staging_path = f"{folder}/_staging-{version}"
    current_path = f"{folder}/{CURRENT}"
    month = coalesce(date_format(utc_month("event_time"), "yyyy-MM"), lit("none"))
    writer = events.withColumn(MONTH, month).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    # Concurrent writers keep one file open per month, so tasks skip the sort and cannot spill.
    with settings.overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK}
    ):
        writer.partitionBy(MONTH).csv(f"{staging_path}/data")

    relative_path = substring_index("_metadata.file_path", "/", -3).alias("file")
    manifest_df = (
        _read_records(spark, staging_path, events.schema)
        .select(relative_path)
        .groupBy("file")
        .agg(count("*").alias("records"))
    )
    manifest_df.repartition(1).sortWithinPartitions("file").write.csv(
        f"{staging_path}/{MANIFEST}", header=True
    )
    file_count, record_count = (
        _read_manifest_csv(spark, staging_path)
        .agg(count("*"), F.sum("records"))
        .first()
    )
    report = ExportReport(current_path, file_count, events.count(), record_count or 0)
    if report.exported_records != report.table_rows:
        raise RowCountError(f"the export was not published: {report}")

    if fs.exists(current_path):
        fs.move(current_path, f"{folder}/_superseded-{version}")
    fs.move(staging_path, current_path)
    return report


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current export back into its original rows."""
    return _read_records(spark, f"{folder}/{CURRENT}", schema)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export's manifest of relative paths (``file``) and row counts (``records``)."""
    return _read_manifest_csv(spark, f"{folder}/{CURRENT}")


def _read_manifest_csv(spark: SparkSession, export_path: str) -> DataFrame:
    return spark.read.csv(
        escape_glob(f"{export_path}/{MANIFEST}"),
        "file string, records bigint",
        header=True,
    )


def _read_records(
    spark: SparkSession, export_path: str, schema: StructType
) -> DataFrame:
    # With the default nullValue, the reader would also treat empty strings as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        escape_glob(f"{export_path}/data"),
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
