"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpointed


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour or itself (large star)."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _below_least(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them (small star); here b < a in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every node of an edge of ``a`` and ``b``.

    Stars need about log(n) steps whatever the length of a chain. Every step
    groups with partial results and joins, so a node with many edges is never
    one group.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, last = checkpointed(ordered), None
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == last:
            break
        last = state
        current = checkpointed(_below_least(_towards_least(current).distinct()).where("a != b").distinct())
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
