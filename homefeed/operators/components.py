"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    `edges` has a and b, of a type that can be ordered. Returns node and component. Every node's edges
    are moved to its smallest neighbour, first those to larger nodes and then those to smaller ones,
    until nothing moves; only minima are gathered per node, so a node with many edges is no problem.
    """
    links = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node without larger neighbours keeps its edge to the smallest.
        large = large.unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        new = _state(links)
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
