"""Connected components of a large graph, by joins and pre-aggregated minima."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b): root is the smallest node that it reaches.

    ``stage`` writes a table and reads it again; the result reads the last one.

    Each step hangs the larger neighbours of a node, then the smaller ones, under its smallest neighbour, until every
    component is a star. The number of steps grows with the logarithm of the graph. A node with very many edges
    costs no task more than others: minima combine before the shuffle, and its edges are joined, never gathered.
    """
    now, before = stage(_down(edges)), None
    while (seen := now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()) != before:
        before = seen
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _down(large)
        now = stage(_down(_hang(large).select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(_lowest(large).select("a", F.col("low").alias("b")))))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _hang(edges: DataFrame) -> DataFrame:
    return edges.join(_lowest(edges), "a")
