"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of (a, b) with the smallest node it can reach.

    Returns (node, component) for nodes that have an edge. Each turn links every
    neighbour of a node to the smallest one around it, first among the larger
    neighbours and then among the smaller ones, until nothing changes; the
    number of turns grows with the logarithm of the longest chain. Turns are
    checkpointed, so that lost executors don't replay earlier ones.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)
