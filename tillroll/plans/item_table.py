"""Maintain a table of the latest record per product by upserting catalog updates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, when

from tillroll.operators.changes import KeyFilter, diff_rows
from tillroll.operators.items import catalog_as_updates, latest_items
from tillroll.schemas import ITEM_ATTRIBUTES, ITEM_COLUMNS
from tillroll.scratch import materialize, scratch_scope
from tillroll.sinks.warehouse import Warehouse, repartition_for_write

SHARD = "shard"
DEFAULT_SHARDS = 8


def _shard(num_shards: int) -> Column:
    return pmod(F.hash(col("product_id").cast("bigint")), lit(num_shards))


@dataclass(frozen=True)
class ItemTable:
    """A table with one row per product and its latest ``updated_at``, which is null if it was never updated.

    Storing that timestamp makes upserts idempotent and lets updates arrive out of order. Products are
    hash-partitioned into shards. An upsert shuffles only the products in its batch and writes only those that change.
    """

    warehouse: Warehouse
    name: str

    def build(self, catalog: DataFrame, num_shards: int = DEFAULT_SHARDS) -> None:
        """Initialize the table from the catalog. A higher ``num_shards`` reduces the data a small upsert reads."""
        items_df = latest_items(catalog_as_updates(catalog)).withColumn(
            SHARD, _shard(num_shards)
        )
        self.warehouse.replace(
            self.name,
            repartition_for_write(items_df, SHARD),
            partition_by=SHARD,
            notes={"shards": num_shards},
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name).drop(SHARD)

    def upsert(self, updates: DataFrame, *, defer: bool = False) -> None:
        """Upsert each product's latest update. Existing rows are overwritten in full, even with nulls.

        With ``defer``, changed rows are only appended, and no shard is rewritten until :meth:`Warehouse.settle` runs.
        """
        self.warehouse.recover(self.name)
        self.warehouse.require(self.name)
        schema = self.warehouse.catalog.read(self.name).schema
        shard = _shard(self.warehouse.notes(self.name)["shards"])
        with scratch_scope():
            latest_updates_df = materialize(
                latest_items(updates).withColumn(SHARD, shard).to(schema)
            )
            shard_filter = col(SHARD).isin(
                [
                    row[SHARD]
                    for row in latest_updates_df.select(SHARD).distinct().collect()
                ]
            )
            key_filter = KeyFilter(latest_updates_df.select("product_id"))
            before_df = materialize(
                self.warehouse.read(
                    self.name, lambda df: key_filter(df.filter(shard_filter))
                )
            )
            self.warehouse.defer_changes(
                self.name,
                diff_rows(
                    before_df, latest_items(before_df.unionByName(latest_updates_df))
                ),
            )
        if not defer:
            self.warehouse.settle(self.name)

    def upsert_with_outcomes(self, updates: DataFrame) -> DataFrame:
        """Run :meth:`upsert` and return the table with each row's ``outcome``.

        The outcome is ``inserted`` for a new product, ``updated`` if any value changed, and ``unchanged`` otherwise.
        """
        self.warehouse.recover(self.name)
        self.warehouse.require(self.name)
        attributes = struct(*ITEM_ATTRIBUTES)
        update_keys_df = updates.select(
            "product_id", lit(True).alias("edited")
        ).distinct()
        existing_df = self.read().select("product_id", attributes.alias("before"))
        before_df = materialize(update_keys_df.join(existing_df, "product_id", "left"))
        self.upsert(updates)
        outcome = (
            when(col("edited") & isnull("before"), "inserted")
            .when(attributes != col("before"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(before_df, "product_id", "left")
            .select(*ITEM_COLUMNS, outcome.alias("outcome"))
        )
