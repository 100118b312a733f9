"""Skew handling: detect hot keys that are too large for one task and process their rows separately.

Hot keys are detected by sampling. The sample only selects which of two exact strategies handles a key,
so a misclassified key can hurt performance but never changes the result.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillroll import settings
from tillroll.frames import quoted

Transform = Callable[[DataFrame], DataFrame]

SMALL_KEY_ROWS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 40
MAX_LISTED_KEYS = 10_000
FAN_OUT = 4_096


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of ``keys``, as up to ``MAX_LISTED_KEYS`` hashes mapped to their share of all rows.

    ``row_count`` is the total row count estimated from the sample, or 0 for a small input.
    """

    keys: tuple[str, ...]
    shares: Mapping[int, float]
    row_count: int = 0

    def __bool__(self) -> bool:
        return bool(self.shares)

    @property
    def complete(self) -> bool:
        return len(self.shares) < MAX_LISTED_KEYS

    @property
    def contains_row(self) -> Column:
        return self._is_among(self.shares)

    def pieces(self, max_share: float) -> Column:
        """Return the number of splits a row's key needs so that none exceeds ``max_share`` of all rows."""
        hashes_by_splits = defaultdict(list)
        for key_hash, share in self.shares.items():
            hashes_by_splits[2 ** max(0, ceil(log2(share / max_share)))].append(
                key_hash
            )
        hot_splits = coalesce(
            *(
                when(self._is_among(hashes), splits)
                for splits, hashes in hashes_by_splits.items()
            )
        )
        return when(self.contains_row, hot_splits).otherwise(1)

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"xxhash64({', '.join(map(quoted, self.keys))}) IN ({', '.join(f'{h}L' for h in hashes)})"
        )


NO_HOT_KEYS = HotKeys((), {})


def small_key_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is cheap for one task, regardless of its share of all rows."""
    return min(SMALL_KEY_ROWS, settings.hot_key_rows(spark))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that would each fill half of an average task or exceed the configured row threshold.

    A composite key can only be hot if every subset of its columns is. Integer columns are much cheaper to
    scan than strings, so if the key has several, they are sampled first, which usually rules out skew.
    """
    integer_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, IntegralType)
    ]
    if 1 < len(integer_keys) < len(keys) and not (
        hot_integer_keys := _sample_hot_keys(df, integer_keys)
    ):
        return HotKeys(tuple(keys), {}, hot_integer_keys.row_count)
    return _sample_hot_keys(df, keys)


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    spark = df.sparkSession
    min_threshold = small_key_rows(spark)
    max_threshold = settings.hot_key_rows(spark)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_threshold)
    top_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("hash"))
        .rollup("hash")
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") >= min_threshold)
        .orderBy(desc("rows"), asc_nulls_first("hash"))
        .limit(MAX_LISTED_KEYS + 1)
        .collect()
    )
    if not top_counts:
        return NO_HOT_KEYS
    grand_total, *candidates = top_counts
    threshold = min(
        max_threshold, grand_total.rows / settings.get_parallelism(spark) / 2
    )
    shares = {
        key.hash: key.rows / grand_total.rows
        for key in candidates
        if key.rows >= threshold
    }
    return HotKeys(tuple(keys), shares, round(grand_total.rows))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int, *, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count`` to limit task size.

    Spark sizes tasks by compressed bytes, which is a poor predictor of downstream memory use.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    num_tasks = ceil(row_count / settings.get_rows_per_task(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        repartition(ceil(num_tasks / num_cores) * num_cores, *keys)
        if num_tasks > 1
        else repartition(*keys)
    )


def split_by_key_size(
    df: DataFrame, hot_keys: HotKeys, *, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to all other rows.

    The two transforms must be equivalent. ``ordinary`` may process each key in a single task, but ``hot``
    must not. If there are too many hot keys to list, ``hot`` receives all rows.
    """
    if not hot_keys:
        return ordinary(df)
    if not hot_keys.complete:
        return hot(df)
    is_hot = hot_keys.contains_row
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row the number of times given in ``count_col``, spreading its copies across tasks."""
    columns = [name for name in df.columns if name != count_col]

    def split_counts(weighted_df: DataFrame) -> DataFrame:
        num_splits = least(col(count_col), lit(FAN_OUT))
        return weighted_df.withColumn(
            "_piece", explode(sequence(lit(0), num_splits - 1))
        ).withColumn(
            count_col, call_function("div", col(count_col) + col("_piece"), num_splits)
        )

    num_partitions = settings.get_parallelism(df.sparkSession)
    salted_df = split_counts(df.filter(col(count_col) > 0)).repartition(
        num_partitions, *columns, "_piece"
    )
    replicated_df = split_counts(salted_df).withColumn(
        "_piece", explode(sequence(lit(1), col(count_col)))
    )
    return replicated_df.select(*columns)
