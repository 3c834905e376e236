"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tarmac.llm.store import stored


def neighbours_to_least(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its least neighbour or, if it is less, to the node."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def smaller_to_least(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): for every node of ``edges`` (a, b) the least node it is connected with.

    Edges are rewired until each node hangs on its component's least node; the number of passes
    grows with the logarithm of the largest component. No node's neighbours are gathered in one place.
    """
    stars = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        state, stars = now, stored(smaller_to_least(neighbours_to_least(stars)))
