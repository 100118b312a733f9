"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps replace each edge with one pointing to a smaller node, so the graph never grows and every
component converges to a star around its smallest node. Each step is an aggregation plus a join that salts
high-degree nodes. Adjacency lists are never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Self-loops and edges with a null endpoint are ignored.
    """
    checkpointer = IterationCheckpointer()
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    current = checkpointer.next(oriented_edges.filter("high > low").distinct())
    fits = fits_broadcast(
        current
    )  # Check once: the row count never grows in later iterations.
    while not _is_star_forest(current):
        current = checkpointer.next(
            _small_star(_large_star(current, fits), current, fits).distinct()
        )
    return current.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, fits: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"], fits=fits)
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, skew_reference: DataFrame, fits: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = lookup(
        edges,
        _min_neighbours(edges, "high"),
        ["high"],
        skewed_like=skew_reference,
        fits=fits,
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    has_extra_edges = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
