"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``edges`` holds one link per row in columns ``a`` and ``b`` (same type);
    direction, repeats and self-links do not matter, rows with a null end are
    ignored. Returns ``node`` and ``component``, one row per node that has a
    link to another node.

    Alternating large-star and small-star steps hang every node ever closer to
    its smallest one, so the number of rounds grows with the logarithm of the
    longest chain. Neighbours are never gathered: each step is a minimum per
    node and a join back, and each round is cut off by a checkpoint.
    """
    e = (edges.filter(F.col(a) != F.col(b))
         .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint())
    before = None
    while True:
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            break
        before = now
        e = _small_star(_large_star(e)).checkpoint()
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node from the node's smallest neighbour (or itself)."""
    both = e.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Hang a node and all its smaller neighbours from the smallest of them."""
    least = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = e.join(least, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()
