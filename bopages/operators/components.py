"""Connected components of a graph that is held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bopages.session import staged


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge with ``low``, the least node that ``u`` touches.

    These nodes are written before the join: only a join of two plain tables lets Spark spread the edges of a hub.
    """
    low = staged(edges.groupBy("u").agg(F.min("v").alias("low")), "least-neighbours")
    return edges.join(low, "u")


def _settled(edges: DataFrame) -> bool:
    """True if all components are stars: each ``u`` has one edge, to a smaller node that has only larger neighbours."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).filter("up > 0 and n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u`` and ``v``, longs); the component is its least node.

    Alternates the large-star and small-star steps: each node hands its larger neighbours, then its smaller
    ones, to the least node it knows.  The edge table never grows, and stars with the least node as centre
    remain after a number of steps that is logarithmic in the longest path.  An empty table gives an empty one.
    """
    edges = staged(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        large = _least_neighbour(both).select(F.col("v").alias("u"), F.least("u", "low").alias("v"), F.col("u").alias("from"))
        large = large.filter("u > from").select("u", "v").distinct()
        small = _least_neighbour(large)
        edges = staged(
            small.select("u", F.col("low").alias("v")).union(small.select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u > v")).distinct(),
            "edges",
        )
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(members.select(F.col("component").alias("node"), "component").distinct())
