"""Connected components of a distributed edge list, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.session import checkpoint_dir


def connected(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of an edge ``(a, b)``; the component is the least node.

    Alternates two steps until nothing moves: every node passes the least node it sees to its
    greater neighbours, then to its smaller ones. Each step aggregates before it joins, so a hub
    with very many neighbours costs its task one row, and the join splits the hub's edges. Edges
    with a NULL end and loops are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = least.where("least < a").select("a", F.col("least").alias("b"))
        edges = large.union(kept).where("a > b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(least).distinct().checkpoint()
        before, state = state, _state(edges)
        if before == state:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Edge count and checksum: equal when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
