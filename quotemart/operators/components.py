"""Connected components of a graph given as pairs of ids.

Alternates two rewrites until nothing changes: every vertex links its larger
neighbours to its smallest neighbour, then every vertex links its smaller
neighbours and itself to the smallest of them.  Each component ends as a star
around its smallest id.  The number of rounds grows with the logarithm of the
graph, not with the length of its longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.session import checkpoint_root


def _nearest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of every ``a``; combines before the shuffle, so a hub costs one row per task."""
    return edges.groupBy("a").agg(F.min("b").alias("nearest"))


def _larger_to_nearest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "nearest").alias("b")).distinct())


def _smaller_to_nearest(edges: DataFrame) -> DataFrame:
    nearest = _nearest(edges)
    moved = edges.join(nearest, "a").where("b <> nearest").select(F.col("b").alias("a"), F.col("nearest").alias("b"))
    return moved.unionByName(nearest.select("a", F.col("nearest").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id that has an edge to another id.

    Edges have no direction; repeated edges, loops and edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
               .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
               .distinct().checkpoint())
    state = _state(current)
    while state[0]:
        current = _smaller_to_nearest(_larger_to_nearest(current)).checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    stars = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal before and after a round only if nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
