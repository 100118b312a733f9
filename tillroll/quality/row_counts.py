"""Row count reconciliation to verify that pipeline steps do not unexpectedly drop or add rows."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.frames import create_local_df, union_with_source, union_all
from tillroll.functions.measures import total


class RowCounter:
    """Counts rows during a write using observed metrics, to avoid computing the DataFrame twice.

    Rows recomputed after an executor failure are double-counted. Use the observed count only to
    confirm an expected count, and fall back to an exact count on a mismatch.
    """

    def __init__(self):
        self._observations = []

    def watch(self, df: DataFrame) -> DataFrame:
        self._observations.append(Observation())
        return df.observe(self._observations[-1], F.count("*").alias("rows"))

    def rows(self) -> int | None:
        """Return the row count once the write completes, or None if Spark pruned an empty observed branch."""
        try:
            return sum(observation.get["rows"] for observation in self._observations)
        except (KeyError, Py4JJavaError):
            return None


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the exact row count of each table using a single action."""
    counts_df = (
        union_with_source({name: df.select() for name, df in tables.items()})
        .groupBy("source_table")
        .count()
    )
    return dict.fromkeys(tables, 0) | dict(counts_df.collect())


def reconcile_merge(
    sources: Mapping[str, DataFrame], merged_df: DataFrame, merged_name: str
) -> DataFrame:
    """Return row counts for each source, their total and the merged table, flagging whether the last two match."""
    counts = count_table_rows(sources)
    expected_count = sum(counts.values())
    actual_count = merged_df.count()
    rows = [(name, count, None) for name, count in counts.items()]
    rows += [
        ("total", expected_count, None),
        (merged_name, actual_count, actual_count == expected_count),
    ]
    return create_local_df(
        merged_df.sparkSession,
        rows,
        "source_name string, row_count bigint, matches_total boolean",
    )


def row_count_reduction(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return a single row with ``rows_before``, ``rows_after`` and ``rows_removed``."""
    combined_df = union_with_source(
        {"before": before_df.select(), "after": after_df.select()}, "side"
    )
    counts_df = combined_df.agg(
        *(
            count_if(col("side") == side).alias(f"rows_{side}")
            for side in ("before", "after")
        )
    )
    return counts_df.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def reconcile_joins(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    join_key: str,
    label_column: str,
) -> DataFrame:
    """Compare the row count of ``fact_df`` before and after a left join to each dimension.

    Join sizes are derived from per-key row counts, so a join that would fan out is never executed.
    """
    join_inputs = [fact_df, *dimensions.values()]
    key_counts_df = (
        union_all(
            df.select(join_key, lit(index).alias("side"))
            for index, df in enumerate(join_inputs)
        )
        .groupBy(join_key)
        .agg(
            *(
                count_if(col("side") == index).alias(f"rows_{index}")
                for index in range(len(join_inputs))
            )
        )
    )
    join_stats = []
    for index, name in enumerate(dimensions, start=1):
        match_count = when(isnotnull(join_key), col(f"rows_{index}"))
        joined_rows = total(col("rows_0") * greatest(match_count, lit(1)))
        join_stats.append(
            struct(
                lit(name).alias(label_column),
                total("rows_0").alias("event_rows"),
                joined_rows.alias("joined_rows"),
            )
        )
    extra_rows = col("joined_rows") - col("event_rows")
    return (
        key_counts_df.agg(array(*join_stats).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumns({"extra_rows": extra_rows, "passed": extra_rows == 0})
    )
