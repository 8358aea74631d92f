"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.llm.storage import written


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Joins each node's neighbours to the least of them and itself instead.

    With ``larger_only`` the neighbours larger than the node are moved, else the smaller ones and itself.
    """
    ways = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = ways.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = ways.join(least, "a")
    if larger_only:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.select("b", "m").union(least).toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the least id of its component, for every id of the edges ``a``, ``b`` but roots.

    Neighbours are joined to their least neighbour, larger and smaller ones in turn, until nothing
    changes; the number of turns grows with the logarithm of a component's size.  Ids may be of any type
    that has an order.  Each turn is a few aggregates and joins over tables no larger than the edges.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    mark = None
    while True:
        edges = written(_linked_to_least(_linked_to_least(edges, larger_only=True), larger_only=False), "component-edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return edges.toDF("id", "root")
        mark = now
