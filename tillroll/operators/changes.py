"""Utilities to compute and apply row-level diffs between two versions of a deduplicated dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillroll.operators.lookup import fits_broadcast
from tillroll.scratch import materialize

SIGN = "tillroll_sign"


def diff_disjoint_rows(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Compute :func:`diff_rows` without a shuffle. The inputs must be deduplicated and disjoint."""
    return removed.withColumn(SIGN, lit(-1)).unionByName(added.withColumn(SIGN, lit(1)))


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows only in ``new`` with a ``SIGN`` of 1, and rows only in ``old`` with a ``SIGN`` of -1."""
    return _net_changes(diff_disjoint_rows(old, new))


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply any number of :func:`diff_rows` results. ``rows`` is not shuffled if the deletes can be broadcast."""
    net_changes = _net_changes(changes)
    fits = fits_broadcast(changes.filter(col(SIGN) < 0))
    retained_rows = _join_on_all_keys(
        rows, net_changes.filter(col(SIGN) < 0).select(*rows.columns), "left_anti", fits
    )
    return retained_rows.unionByName(net_changes.filter(col(SIGN) > 0).drop(SIGN))


class KeyFilter:
    """Filters rows with a null-safe semi join on the materialized ``keys``, broadcast if small to avoid a shuffle.

    Set ``known_to_fit`` to skip the size check when a larger table is already known to be broadcastable.
    """

    def __init__(self, keys: DataFrame, *, known_to_fit: bool = False):
        self._fits = known_to_fit or fits_broadcast(keys)
        self._keys = keys if self._fits else materialize(keys.distinct())

    def __call__(self, rows: DataFrame) -> DataFrame:
        return _join_on_all_keys(rows, self._keys, "left_semi", self._fits)


def _net_changes(changes: DataFrame) -> DataFrame:
    summed = changes.groupBy(*changes.drop(SIGN).columns).agg(
        F.sum(SIGN).cast("int").alias(SIGN)
    )
    return summed.filter(col(SIGN) != 0)


def _join_on_all_keys(
    rows: DataFrame, keys: DataFrame, how: str, fits: bool
) -> DataFrame:
    """Join on all columns of ``keys`` using null-safe equality."""
    renamed_keys = keys.toDF(*(f"_other_{name}" for name in keys.columns))
    join_conditions = [
        col(name).eqNullSafe(col(f"_other_{name}")) for name in keys.columns
    ]
    return rows.join(
        broadcast(renamed_keys) if fits else renamed_keys, join_conditions, how
    )
