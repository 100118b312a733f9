"""Store shards as immutable Parquet files tracked by a manifest.

Each version is a new folder with its own manifest, which may reference files from earlier versions.
The manifest is written last, so an interrupted job leaves the previous version intact.
"""

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll import settings
from tillroll.filesystem import FileSystem, escape_glob
from tillroll.frames import create_local_df
from tillroll.llm.tables import pack_rows, unpack_rows
from tillroll.scratch import materialize

TARGET_FILE_BYTES = 256 * 1024 * 1024
MIN_FILE_BYTES = 256 * 1024
FILES_PER_TASK = 2

_MANIFEST_SCHEMA = "name string, path string, shard int, rows bigint, size bigint, largest_row bigint, largest_group bigint"


@dataclass(frozen=True)
class ShardFile:
    """Manifest entry for one file, whose rows are tagged with its ``name``. A *group* is all rows with identical text."""

    name: str
    path: str
    shard: int
    rows: int
    size: int
    largest_row: int
    largest_group: int


@dataclass(frozen=True)
class Shards:
    """One version of a sharded corpus. Each record stores the input ``row`` with its ``size``, ``group`` and ``file``."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Shards":
        manifest_rows = (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(escape_glob(f"{folder}/manifest"))
            .collect()
        )
        schema = spark.read.parquet(escape_glob(f"{folder}/schema")).schema
        return cls(
            spark, schema, _sort_shard_files(ShardFile(*row) for row in manifest_rows)
        )

    @classmethod
    def publish(
        cls,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        files: Iterable[ShardFile],
    ) -> "Shards":
        shards = cls(spark, schema, _sort_shard_files(files))
        shards.records([]).write.parquet(f"{folder}/schema")
        create_local_df(spark, map(astuple, shards.files), _MANIFEST_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder}/manifest")
        return shards

    def sizes(self) -> dict[int, int]:
        totals = Counter()
        for file in self.files:
            totals[file.shard] += file.size
        return dict(totals)

    def records(self, files: Sequence[ShardFile]) -> DataFrame:
        """Read the records in ``files``, adding each record's row ``index`` within its file."""
        if not files:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return (
                self.spark.range(0)
                .select(*null_columns)
                .withColumn("index", lit(0).cast("bigint"))
            )
        records_df = self.spark.read.schema(self.schema).parquet(
            *(escape_glob(file.path) for file in files)
        )
        return records_df.withColumn("index", col("_metadata.row_index"))

    def read(self) -> DataFrame:
        """Read all rows with their ``size``, ``shard`` and ``slot`` (contiguous index in the shard), without a shuffle."""
        row_counts, offsets = Counter(), []
        for file in self.files:
            offsets.append((file.name, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        offsets_df = create_local_df(
            self.spark, offsets, "file string, shard int, first_slot bigint"
        )
        joined_df = self.records(self.files).join(broadcast(offsets_df), "file")
        return unpack_rows(
            joined_df.withColumn("slot", col("first_slot") + col("index")),
            ["size", "shard", "slot"],
        )


def _sort_shard_files(files: Iterable[ShardFile]) -> tuple[ShardFile, ...]:
    """Sort by shard, then largest group first, so that transfers from the end of a shard move fine-grained blocks."""
    return tuple(
        sorted(
            files,
            key=lambda file: (file.shard, -file.largest_group, -file.size, file.name),
        )
    )


def row_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def write_shards(
    documents: DataFrame,
    folder: str,
    num_shards: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> Shards:
    """Hash-partition rows by text into ``num_shards`` shards in the new ``folder``, co-locating identical texts.

    Files hold up to roughly ``file_bytes``. A group that exceeds this size, such as a large number of null
    texts, is salted across several files in its shard to avoid skewed write tasks.
    """
    spark = documents.sparkSession
    records = pack_rows(documents, size=row_size(col("text")), group=xxhash64("text"))
    group_sizes = materialize(records.groupBy("group").agg(F.sum("size").alias("size")))
    total_bytes = group_sizes.agg(F.sum("size")).first()[0] or 0
    file_bytes = min(
        file_bytes,
        max(
            MIN_FILE_BYTES,
            total_bytes // (FILES_PER_TASK * settings.get_parallelism(spark)),
        ),
    )

    # Safe to broadcast: there are fewer oversized groups than files, so this table is smaller than the manifest.
    skewed_df = group_sizes.filter(col("size") > file_bytes).select(
        "group", ceil(col("size") / file_bytes).alias("spread")
    )
    salted_part = concat_ws("-", F.hex("group"), pmod(xxhash64("row.doc_id"), "spread"))
    hashed_part = pmod(
        xxhash64("group"), lit(total_bytes // (num_shards * file_bytes) + 1)
    ).cast("string")
    sharded_df = records.join(broadcast(skewed_df), "group", "left").select(
        *records.columns,
        pmod("group", lit(num_shards)).cast("int").alias("shard"),
        when(col("spread").isNull(), hashed_part).otherwise(salted_part).alias("part"),
    )
    files = write_files(
        sharded_df.repartition(settings.get_parallelism(spark), "shard", "part"), folder
    )
    return Shards.publish(
        spark, folder, records.withColumn("file", lit("")).schema, files
    )


def write_files(records: DataFrame, folder: str) -> list[ShardFile]:
    """Write one file per ``shard`` and ``part``. All records for a file must already be in the same partition."""
    spark = records.sparkSession
    data_path = f"{FileSystem(spark).absolute(folder)}/data"
    file_name = concat_ws("/", "shard", "part", lit(uuid.uuid4().hex[:12]))
    output_df = records.select(
        "row", "size", "group", file_name.alias("file"), "shard", "part"
    )
    writer = output_df.sortWithinPartitions(
        "shard", "part", "group", "row.doc_id"
    ).write
    writer.options(compression="zstd", maxRecordsPerFile=0).partitionBy(
        "shard", "part"
    ).parquet(data_path)

    groups = (
        spark.read.schema(output_df.schema)
        .parquet(escape_glob(data_path))
        .groupBy("file", "shard", "part", "group")
    )
    file_stats = (
        groups.agg(
            count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
        )
        .groupBy("file", "shard", "part")
        .agg(F.sum("rows"), F.sum("size"), F.max("largest"), F.max("size"))
    )
    return [
        ShardFile(file, f"{data_path}/shard={shard}/part={part}", shard, *stats)
        for file, shard, part, *stats in file_stats.collect()
    ]
