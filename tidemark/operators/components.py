"""Connected components of a large undirected graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved


def links_by_value(left: DataFrame, right: DataFrame) -> DataFrame:
    """Link the nodes of two tables (columns ``value``, ``node``) that hold an equal value.

    Each node is linked to the least one of the other side, which joins the
    same nodes as all pairs would, with one link a node.
    """
    def to_least(nodes: DataFrame, others: DataFrame) -> DataFrame:
        least = others.groupBy("value").agg(F.min("node").alias("b"))
        return nodes.join(least, "value").select(F.col("node").alias("a"), "b")

    return to_least(left, right).union(to_least(right, left))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``.  Each round links every node's larger
    neighbours to its smallest one, then its smaller neighbours to the smallest
    (alternating large and small stars), which halves long chains, so the rounds
    grow with the logarithm of the longest one.  Each round is written to the
    shared folder; nothing but one count comes back to the driver.
    """
    pairs = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        pairs = saved(_small_star(_large_star(pairs)), "links")
        # The links are all stars, and so final, when the summary no longer changes.
        now = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())


def _to_smallest(neighbours: DataFrame, smallest: DataFrame) -> DataFrame:
    return neighbours.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("b", "a"))
    smallest = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest-neighbours")
    return _to_smallest(both.where("b > a"), smallest).where("a <> b").distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = saved(pairs.groupBy("a").agg(F.min("b").alias("least")), "smallest-neighbours")
    return _to_smallest(pairs, smallest).where("a <> b").union(smallest.select("a", F.col("least").alias("b"))).distinct()
