"""Connected components of an edge table, by alternating star contractions.

Each round links the larger neighbours of every vertex to its smallest neighbour, then the
smaller ones, until only stars around the smallest vertices remain.  All work is joins and
grouped minima over edges in shared storage; the session's main program sees two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import saved


def _stars(links: DataFrame) -> DataFrame:
    """Links every ``v`` of the links ``(u, v)`` to the smallest of ``u`` and its neighbours."""
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(smallest, "u")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct links ``(a, b)`` with ``a > b``."""
    return pairs.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of the edges ``(a, b)``; the root is the smallest one
    that can be reached.  Self-links and repeated or reversed links change nothing."""
    edges = saved(_ordered(edges.select("a", "b")))
    state = _state(edges)
    while state[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _ordered(_stars(both).filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        near = _stars(down)
        small = near.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            near.select(F.col("u").alias("a"), F.col("m").alias("b")))
        edges = saved(_ordered(small))
        before, state = state, _state(edges)
        if state == before:
            break
    leaves = edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return leaves.union(edges.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())
