"""Skew-safe window functions over the preceding rows of a key, even if it is too large for one task.

A *look-back* adds columns computed from the preceding rows: a lag, a running sum or a running
maximum. :func:`look_back_whole` uses a plain window. :func:`look_back_in_blocks` produces the
same result by splitting each key into blocks. :func:`apply_per_key` runs a transformation with
the former on non-hot keys and the latter on hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from tillroll import settings
from tillroll.operators.skew import (
    find_hot_keys,
    repartition_by_row_count,
    small_key_rows,
    split_by_key_size,
)
from tillroll.scratch import materialize

BLOCKS_PER_TASK = 8
MAX_BLOCKS = 65_536
SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class Measure:
    """A value computed over preceding rows, defined as both a window function and a per-block aggregate."""

    value: Column
    before_row: Callable[[Column, WindowSpec], Column]
    of_block: Callable[[Column, Column], Column]


class LookBack(Protocol):
    """Adds one column per measure, ordering rows by the ``order`` columns, ascending with nulls first."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        /,
        **measures: Measure,
    ) -> DataFrame: ...


Step = Callable[[DataFrame, LookBack], DataFrame]


def previous(value: Column) -> Measure:
    """Return a measure for ``value`` in the previous row; null for a key's first row."""
    return Measure(value, lambda column, window: lag(column).over(window), max_by)


def sum_before(value: Column) -> Measure:
    """Return a measure for the sum of ``value`` over all preceding rows; null if they have no non-null value."""
    return _aggregate_before(value, F.sum)


def max_before(value: Column) -> Measure:
    """Return a measure for the maximum of ``value`` over all preceding rows; null if they have no non-null value."""
    return _aggregate_before(value, F.max)


def _aggregate_before(value: Column, aggregate: Callable[[Column], Column]) -> Measure:
    return Measure(
        value,
        lambda column, window: aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, _sort_key: aggregate(column),
    )


def look_back_whole(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **measures: Measure
) -> DataFrame:
    """Compute ``measures`` with one window partition per key. Use only for keys known not to be hot."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: m.before_row(m.value, window) for name, m in measures.items()}
    )


def look_back_in_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **measures: Measure
) -> DataFrame:
    """Compute ``measures`` over keys of any size, or over the whole table if ``keys`` is empty.

    Rows are split into blocks at global quantiles of the sort order, and each block is aggregated to
    one row per key. A window over those aggregates computes the carry-in from earlier blocks, which is
    prepended to each block as an extra row. Rows that tie on every order column land in the same block,
    so callers should pre-aggregate duplicates.
    """
    values = materialize(
        rows.withColumns({name: measure.value for name, measure in measures.items()})
    )
    block_count = min(
        BLOCKS_PER_TASK * settings.get_parallelism(rows.sparkSession), MAX_BLOCKS
    )
    min_block_rows = ceil(small_key_rows(rows.sparkSession) / BLOCKS_PER_TASK)
    blocks = values.withColumn(
        "_block", quantile_block(values, order, block_count, min_block_rows)
    )

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        return {name: m.before_row(col(name), window) for name, m in measures.items()}

    carry_in = (
        blocks.groupBy(*keys, "_block")
        .agg(
            *(
                m.of_block(col(name), struct(*order)).alias(name)
                for name, m in measures.items()
            )
        )
        .withColumns(build_window_cols(Window.partitionBy(*keys).orderBy("_block")))
    )
    return (
        blocks.withColumn("_is_data", lit(True))
        .unionByName(
            carry_in.withColumn("_is_data", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            build_window_cols(
                Window.partitionBy("_block", *keys).orderBy("_is_data", *order)
            )
        )
        .filter("_is_data")
        .drop("_block", "_is_data")
    )


def quantile_block(
    rows: DataFrame, order: Sequence[str], block_count: int, min_block_rows: int = 1
) -> Column:
    """Return a block index, increasing with ``order``, that splits ``rows`` into up to ``block_count`` quantile blocks.

    Boundaries are estimated from a few sampled rows per block, and each row is assigned by binary search.
    Fewer blocks are used if they would otherwise be smaller than ``min_block_rows``.
    """
    row_count = rows.count()
    block_count = min(block_count, row_count // min_block_rows)
    if block_count <= 1:
        return lit(0)
    timestamp_cols = {name for name, dtype in rows.dtypes if dtype == "timestamp"}
    sort_key = struct(
        *(
            unix_micros(name).alias(name) if name in timestamp_cols else name
            for name in order
        )
    )
    sample = rows.select(sort_key.alias("position")).sample(
        min(1.0, SAMPLES_PER_BLOCK * block_count / row_count), seed=0
    )
    quantiles = expr(
        f"transform(sequence(1L, {block_count - 1}), step -> get(sorted, int(size(sorted) * step DIV {block_count})))"
    )
    bounds_df = sample.agg(sort_array(collect_list("position")).alias("sorted")).select(
        array_distinct(quantiles)
    )
    bounds = from_json(
        lit(bounds_df.select(to_json(bounds_df[0])).first()[0]),
        bounds_df.schema[0].dataType,
    )

    def advance_search(block: Column, step: Column) -> Column:
        return when(get(bounds, block + step - 1) <= sort_key, block + step).otherwise(
            block
        )

    return F.aggregate(
        lit([2**bit for bit in reversed(range((block_count - 1).bit_length()))]),
        lit(0),
        advance_search,
    )


def apply_per_key(rows: DataFrame, keys: Sequence[str], step: Step) -> DataFrame:
    """Apply ``step(rows, look_back)`` with skew handling. ``step`` must process each key independently.

    Non-hot keys are shuffled once, and every aggregation and look-back in ``step`` that includes
    ``keys`` reuses that shuffle. Hot keys are pre-aggregated before each shuffle and split into blocks.
    """
    hot_keys = find_hot_keys(rows, keys)
    return split_by_key_size(
        rows,
        hot_keys,
        ordinary=lambda df: step(
            repartition_by_row_count(df, keys, hot_keys.row_count), look_back_whole
        ),
        hot=lambda df: step(df, look_back_in_blocks),
    )


def value_ranks(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Return each distinct value of ``value_col`` with its rank: 1 plus the number of rows with a greater value."""
    counts = rows.groupBy(value_col).count().withColumn("_descending", -col(value_col))
    cumulative_counts = look_back_in_blocks(
        counts, [], ["_descending"], ahead=sum_before(col("count"))
    )
    return cumulative_counts.select(
        value_col, (coalesce("ahead", lit(0)) + 1).alias(rank_col)
    )
