"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _towards_least(edges: DataFrame, keep: bool) -> DataFrame:
    """Point the neighbours ``b`` of each ``a`` to the least node around it.

    Neighbours are joined with one minimum per node, so a node with very many
    neighbours is never gathered in one place.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.where(F.col("b") > F.col("a")) if keep else edges
    moved = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not keep:
        moved = moved.union(least)
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return node and component (its least node) for every node of ``links`` (a, b: bigint).

    Alternates two steps until nothing changes: all larger neighbours of a node,
    then all smaller ones, are linked to the least node around it.  The number
    of rounds grows with the logarithm of the longest chain.  Links of a node to
    itself count for nothing.
    """
    swap = lambda e: e.select(F.col("b").alias("a"), F.col("a").alias("b"))
    edges, before = stored(links.where("a != b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        larger = _towards_least(edges.union(swap(edges)), keep=True)
        downward = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(_towards_least(downward, keep=False))
