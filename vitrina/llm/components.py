"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(near: DataFrame, keep_larger: bool) -> DataFrame:
    """Links every neighbour ``b`` of ``a`` to the smallest node around ``a``."""
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = near.join(smallest, "a")
    if keep_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.select("b", "root").union(smallest.select(F.col("a").alias("b"), "root")).toDF("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), ``root`` being the smallest node reachable.

    Each pass first links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, until every component is a star around
    its root.  The number of links never grows, a hub is reduced by partial
    aggregation and its join can be split, and only one number per pass
    reaches the driver.  Links from a node to itself count for nothing.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        large = _to_smallest(_both_ways(edges), keep_larger=True).where("a <> b").distinct()
        small = _to_smallest(large, keep_larger=False).where("a <> b").distinct()
        edges = stored(small, "components")
