"""Left joins from a large fact table to a dimension of unknown size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from tillroll import settings
from tillroll.frames import quoted
from tillroll.operators.skew import (
    HotKeys,
    Transform,
    find_hot_keys,
    repartition_by_row_count,
)
from tillroll.scratch import materialize

WORD_BYTES = 8
SALTS_PER_TASK = 16  # Salts hash to arbitrary partitions, so several per task are needed to balance the load.
KEYS_PER_BUCKET = 32
BUCKET_BYTES = 64
NUMBERING_SHARDS = 64


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of one value in Spark, in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
            lit(2 * WORD_BYTES),
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        content_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value).cast("bigint")
    else:
        return lit(WORD_BYTES)
    return coalesce(content_bytes, lit(0)) + 2 * WORD_BYTES


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return the per-row size estimate that :func:`fits_broadcast` sums, for jobs that already scan ``table``."""
    return _estimate_value_bytes(struct("*"), table.schema)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether its estimated size is within the broadcast threshold."""
    size_bytes = (
        table.agg(F.sum(_estimate_value_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )
    return size_bytes <= settings.get_broadcast_threshold_bytes(table.sparkSession)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    where: Column | None = None,
    skewed_like: DataFrame | HotKeys | None = None,
    fits: bool | None = None,
    result_rows: int = 0,
) -> DataFrame:
    """Left join on ``keys``, returning the columns of ``facts`` followed by the non-key columns of ``dimension``.

    The dimension is broadcast if its measured size allows. Otherwise both sides are shuffled, and
    hot keys are salted to spread their rows across tasks. Null keys never match.

    ``where`` is an additional join condition. ``skewed_like`` avoids computing derived facts twice: pass
    either another table to sample for hot keys, or the hot keys themselves. ``fits`` skips the size check:
    pass the result of :func:`fits_broadcast` for a table at least as large as the dimension. If the
    join fans out, an estimated ``result_rows`` bounds the output of each shuffle partition.
    """
    attributes = [name for name in dimension.columns if name not in keys]
    output_cols = [quoted(name) for name in (*facts.columns, *attributes)]

    if fits is None:
        fits = fits_broadcast(dimension)
    if fits:
        dimension = broadcast(dimension)
    elif skewed_like is not None or not facts.isStreaming:
        # The partition ID spreads exact duplicates across salts. Unlike a random number, it is stable on retry.
        salt_hash = F.hash(struct("*"), spark_partition_id())
        hot_keys = (
            skewed_like
            if isinstance(skewed_like, HotKeys)
            else find_hot_keys(skewed_like or facts, keys)
        )
        facts, dimension, keys = salt_join_inputs(
            facts, dimension, keys, hot_keys, salt_hash
        )
        if result_rows:
            facts = repartition_by_row_count(facts, keys, result_rows)

    conditions = [col(key) == col(f"_dimension_{key}") for key in keys]
    if where is not None:
        conditions.append(where)
    dimension = dimension.withColumnsRenamed({key: f"_dimension_{key}" for key in keys})
    return facts.join(dimension, reduce(and_, conditions), "left").select(*output_cols)


def packed_lookup(dimension: DataFrame, key: str) -> Transform | None:
    """Build a broadcast :func:`lookup` for a materialized ``dimension`` that is too large to broadcast directly.

    ``key`` must be a unique integer column. The attributes are dictionary-encoded: each distinct combination
    is broadcast once with an ID, and the keys are broadcast as small maps to those IDs, at 10 to 14 bytes
    per key. This avoids shuffling the facts. Returns None if either the dictionary or the maps are still too large.
    """
    if not isinstance(dimension.schema[key].dataType, IntegralType):
        return None
    attributes = [quoted(name) for name in dimension.columns if name != key]
    entries = dimension.filter(isnotnull(key)).select(
        key, struct(*attributes).alias("_values")
    )
    key_count, int_key_count = entries.agg(
        count("*"), count(col(key).try_cast("int"))
    ).first()
    key_type, entry_bytes = ("int", 8) if int_key_count == key_count else ("bigint", 12)
    bucket_count = key_count // KEYS_PER_BUCKET + 1
    if (
        key_count * entry_bytes + bucket_count * BUCKET_BYTES
        > settings.get_broadcast_threshold_bytes(dimension.sparkSession)
    ):
        return None

    shard = pmod(F.hash("_values"), lit(NUMBERING_SHARDS))
    value_id = (
        row_number().over(Window.partitionBy(shard).orderBy("_values"))
        * NUMBERING_SHARDS
        + shard
    )
    dictionary = materialize(
        entries.select("_values").distinct().withColumn("_number", value_id)
    )
    if not fits_broadcast(dictionary):
        return None

    packed_key = col(key).try_cast(key_type)
    bucket = pmod(xxhash64(packed_key), lit(bucket_count))
    key_to_id = map_from_entries(collect_list(struct(packed_key, "_number"))).alias(
        "_numbers"
    )
    buckets = materialize(
        entries.join(broadcast(dictionary), "_values")
        .groupBy(bucket.alias("_bucket"))
        .agg(key_to_id)
    )

    def join_dimension(facts: DataFrame) -> DataFrame:
        if not isinstance(facts.schema[key].dataType, IntegralType):
            return lookup(facts, dimension, [key], fits=False)
        return (
            facts.withColumn("_bucket", bucket)
            .join(broadcast(buckets), "_bucket", "left")
            .withColumn("_number", try_element_at("_numbers", packed_key))
            .join(broadcast(dictionary), "_number", "left")
            .select(*map(quoted, facts.columns), "_values.*")
        )

    return join_dimension


def salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    salt_hash: Column,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the facts, dimension and join keys, salted to spread hot keys across tasks.

    A key's salt count is proportional to its size. Each fact row gets one salt, chosen by ``salt_hash``,
    and each dimension row is replicated for every salt, so replication scales with parallelism rather than
    data volume. Dimension keys are cast to the fact key types so that equal values hash identically.
    """
    keys_to_cast = [
        key for key in keys if dict(facts.dtypes)[key] != dict(dimension.dtypes)[key]
    ]
    dimension = dimension.withColumns(
        {key: col(key).try_cast(facts.schema[key].dataType) for key in keys_to_cast}
    )
    if not hot_keys:
        return facts, dimension, list(keys)
    salt_count = hot_keys.pieces(
        1 / (SALTS_PER_TASK * settings.get_parallelism(facts.sparkSession))
    )
    return (
        facts.withColumn(
            "_salt",
            when(
                hot_keys.contains_row, pmod(salt_hash, salt_count).cast("int")
            ).otherwise(0),
        ),
        dimension.withColumn("_salt", explode(sequence(lit(0), salt_count - 1))),
        [*keys, "_salt"],
    )
