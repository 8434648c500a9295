"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least id around the node."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them (a > b in every pair)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b")))


def connected_components(pairs: DataFrame) -> DataFrame:
    """(id, component) for every id in ``pairs(a, b)``, component being the least id reachable.

    Alternates large-star and small-star steps until each component is a star around its least
    id. Both steps aggregate before they join, so a node with very many links is a skewed join
    key, which adaptive execution splits, and never one group in one task. Loops are dropped,
    repeated pairs count once, and no pairs give no rows.
    """
    edges = saved(pairs.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select("b", F.col("b").alias("component")).distinct())
        seen = tuple(state)
        edges = saved(_small_star(_large_star(edges).distinct()).distinct())
