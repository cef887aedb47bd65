"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.store import written


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node around it.

    both_ways: all neighbours are considered and the larger ones are tied, else
    only the smaller ones and the node itself.  The minimum is aggregated before
    it meets the edges, so a node with many neighbours is no single group.
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    tied = edges.join(least, F.col("a") == F.col("node"))
    if both_ways:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for each node of links (a, b) that isn't the smallest itself."""
    larger = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = written(larger.distinct(), "component-edges")
    state = None
    while True:
        edges = written(_towards_smallest(_towards_smallest(edges, True), False), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
