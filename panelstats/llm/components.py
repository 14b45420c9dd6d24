"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_forest(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (a, b) to the smallest node it can reach.

    Alternates two rewirings until nothing changes: each node's larger
    neighbours move to its smallest one, then its smaller neighbours do.  Nodes
    with very many edges only take part in aggregates and joins, never in one
    group in memory.  The edges and every round are written to the checkpoint
    folder, so edges are found once and a lost executor repeats one round at most.
    Returns (node, component) without the smallest nodes themselves; no edges
    give no rows.
    """
    edges = _larger_first(edges).checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        edges = _larger_first(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _larger_first(moved.unionByName(least.toDF("a", "b"))).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
