"""Erase users from every stored copy of their events."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from tillroll.errors import RowCountError
from tillroll.frames import union_with_source
from tillroll.operators.lookup import fits_broadcast, lookup, packed_lookup
from tillroll.operators.skew import Transform
from tillroll.plans.incremental import ARRIVALS, CHANGES, INDEX
from tillroll.scratch import materialize, scratch_scope
from tillroll.sinks.warehouse import BACKUP, PENDING, Warehouse
from tillroll.streaming.runs import SET_ASIDE

log = logging.getLogger(__name__)

# Suffixes of the auxiliary tables from which a rollback or rebuild could restore erased rows.
_AUXILIARY_SUFFIXES = (BACKUP, ARRIVALS, CHANGES, INDEX, SET_ASIDE)

Totals = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class ErasureReceipt:
    table: str
    rows_before: int
    rows_erased: int
    rows_after: int
    users_erased: int


@dataclass(frozen=True)
class ReceiptWithTotals(ErasureReceipt):
    totals: dict[str, object]


def erase_users(
    warehouse: Warehouse,
    tables: Sequence[str],
    users_df: DataFrame,
    *,
    totals: Totals | None = None,
) -> list[ErasureReceipt]:
    """Delete all rows whose ``user_id`` is in ``users_df`` from ``tables`` and their auxiliary tables.

    Each table is validated and then fully replaced, without a backup. Tables with no matching rows are skipped,
    so an interrupted erasure can be completed by rerunning it. External tables are rejected before anything
    changes, because the warehouse does not own their files. Quarantined CSV lines are not searched.

    ``totals`` maps columns to aggregate functions, such as ``{"price": F.sum}``. Each receipt then includes those
    aggregates over the remaining rows, for the columns its table has, which avoids rescanning a rewritten table.
    """
    names = list(
        dict.fromkeys(
            table + suffix for table in tables for suffix in ("", *_AUXILIARY_SUFFIXES)
        )
    )
    for name in names:
        warehouse.recover(name)
    warehouse.require(*tables)
    names = list(filter(warehouse.exists, names))
    if external_tables := list(filter(warehouse.catalog.external_location, names)):
        raise ValueError(
            f"rows cannot be erased from the files of attached tables: {', '.join(external_tables)}"
        )

    with scratch_scope():
        user_ids_df = materialize(
            users_df.select("user_id")
            .dropna()
            .distinct()
            .withColumn("_listed", lit(True))
        )
        can_broadcast = fits_broadcast(user_ids_df)
        packed_join = None if can_broadcast else packed_lookup(user_ids_df, "user_id")
        flag_rows = packed_join or partial(
            lookup, dimension=user_ids_df, keys=["user_id"], fits=can_broadcast
        )
        receipts = _count_rows_to_erase(
            warehouse,
            [name for name in names if not warehouse.exists(name + PENDING)],
            flag_rows,
        )
        # Unless the user IDs are broadcast, validation would also have to shuffle the aggregated columns.
        validation_totals = totals if totals and (can_broadcast or packed_join) else {}

        def erase(name: str) -> ErasureReceipt:
            warehouse.settle(name)
            receipt = (
                receipts.get(name)
                or _count_rows_to_erase(warehouse, [name], flag_rows)[name]
            )
            computed_totals = (
                _erase_from_table(warehouse, receipt, flag_rows, validation_totals)
                if receipt.rows_erased
                else {}
            )
            log.info("%s", receipt)
            if not totals:
                return receipt
            return ReceiptWithTotals(
                *astuple(receipt),
                computed_totals or _compute_totals(warehouse.read(name), totals),
            )

        return [erase(name) for name in names]


def _count_rows_to_erase(
    warehouse: Warehouse, tables: Sequence[str], flag_rows: Transform
) -> dict[str, ErasureReceipt]:
    """Count the rows and users to erase from each table, in a single job so the user IDs are broadcast only once."""

    def count_matches(df: DataFrame) -> DataFrame:
        user_count = count_distinct(when(col("_listed"), col("user_id")))
        return flag_rows(df.select("user_id")).agg(
            count("*"), count("_listed"), user_count
        )

    count_dfs = {
        name: count_matches(df) for name, df in warehouse.read_all(tables).items()
    }
    counts = union_with_source(count_dfs).collect() if count_dfs else []
    return {
        name: ErasureReceipt(name, total, erased, total - erased, users)
        for name, total, erased, users in counts
    }


def _erase_from_table(
    warehouse: Warehouse, receipt: ErasureReceipt, flag_rows: Transform, totals: Totals
) -> dict:
    """Rewrite the table without flagged rows, then validate against ``receipt`` and compute ``totals`` in one scan."""
    table = receipt.table
    stored_df = warehouse.read(receipt.table)
    agg_exprs = _aggregates(stored_df, totals)
    with warehouse.rewriting(
        table, flag_rows(stored_df).filter(isnull("_listed")).drop("_listed")
    ) as staged_df:
        written_df = flag_rows(
            staged_df.select(*dict.fromkeys(["user_id", *agg_exprs]))
        )
        row_count, flagged_count, *values = written_df.agg(
            count("*"), count("_listed"), *agg_exprs.values()
        ).first()
        if (row_count, flagged_count) != (receipt.rows_after, 0):
            raise RowCountError(
                f"{table} was not published: it lost other rows, or kept some of a listed user"
            )
    return dict(zip(agg_exprs, values, strict=True))


def _compute_totals(df: DataFrame, totals: Totals) -> dict:
    agg_exprs = _aggregates(df, totals)
    return df.agg(*agg_exprs.values()).first().asDict() if agg_exprs else {}


def _aggregates(df: DataFrame, totals: Totals) -> dict[str, Column]:
    return {
        name: aggregate(name).alias(name)
        for name, aggregate in totals.items()
        if name in df.columns
    }
