"""Connected components by alternating large-star and small-star steps.

Each step hangs the neighbours of a node on the smallest node it knows.  The
number of rounds grows with the logarithm of a component's diameter, so long
chains are as cheap as stars.  Steps are joins and grouped minimums: no
component or neighbour list is ever gathered in one place, and every step's
edges are stored (``store``), which keeps the lineage short and lets Spark
split the rows of a node with very many neighbours over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Store = Callable[[DataFrame, str], DataFrame]


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = store(both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low")), "graph_lowest")
    return _downward(both.join(lowest, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    lowest = store(edges.groupBy("src").agg(F.min("dst").alias("low")), "graph_lowest")
    moved = edges.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return _downward(moved.unionByName(lowest.select("src", F.col("low").alias("dst"))))


def _content(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """(node, component) for every node of the undirected edges (src, dst).

    ``component`` is the smallest node of the component.  Nodes need an
    order; edges with a NULL end are ignored.
    """
    current = store(_downward(edges), "graph_edges")
    before, after = None, _content(current)
    while after != before:
        current = store(_small_star(store(_large_star(current, store), "graph_edges"), store), "graph_edges")
        before, after = after, _content(current)
    roots = current.select(F.col("dst").alias("node")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
