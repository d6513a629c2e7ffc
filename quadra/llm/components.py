"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.runtime import materialize


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: node, component (its smallest node).

    ``links`` has two long columns, ``a`` and ``b``; direction, order and
    repeats do not matter.  Each round ties the larger neighbours of every node
    to its smallest one, then the smaller ones, until only stars are left; the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = materialize(_pairs(links.select("a", "b")))
    state = None
    while state != (state := _state(edges)):
        edges = materialize(_pairs(_star(_star(edges, larger=True), larger=False)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _pairs(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(edges: DataFrame, *, larger: bool) -> DataFrame:
    """Ties neighbours of each node to the smallest of them and itself: the larger ones, or the others and itself."""
    if larger:
        near = edges.union(edges.select("b", "a"))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return near.join(materialize(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("least")))
    return edges.join(least, "a").select("b", "least").toDF("a", "b").union(least)
