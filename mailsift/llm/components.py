"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near") if larger else edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    linked = both.join(least, "node")
    if larger:
        pairs = linked.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        pairs = linked.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return pairs.where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with an edge.

    ``edges`` has two columns of numbers.  Alternates large-star and small-star steps, which keep the number of edges and
    need about as many rounds as the logarithm of the longest chain.  Nodes with many neighbours are
    aggregated before each shuffle.
    """
    edges = edges.toDF("a", "b").where("a != b")
    before = None
    while True:
        edges = stored(_star(_star(edges, True), False), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
