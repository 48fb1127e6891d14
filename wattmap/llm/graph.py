"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(src, dst)``; component is the smallest node reachable.

    Nodes are longs. Rows with a null end and self-links are ignored, so an
    empty table gives an empty result. Alternates "large star" and "small
    star" steps (every node re-links its neighbours to the smallest one) until
    the link set no longer changes; the number of rounds grows with the
    logarithm of the longest path. Each step is checkpointed, so a lost
    executor re-reads finished work. The minimum per node is stored before it
    is joined back: both join sides are then plain shuffles, whose hot nodes
    Spark can split.
    """
    edges = (
        links.where("src <> dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    seen = _state(edges)
    while seen[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = _state(edges)
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free fingerprint of a set of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    return (
        both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    moved = edges.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()
