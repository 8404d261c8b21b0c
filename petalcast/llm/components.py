"""Connected components of a graph of links, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalcast.llm.common import saved


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the smallest of them."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root"))
    linked = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.union(smallest.select("a", F.col("root").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node it is linked to, however far.

    Each pass about squares the reach of a link, so the passes grow with the logarithm of the longest
    chain.  Tables between passes lie in the shared checkpoint folder.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = saved(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = state(current)
    while before[0]:
        current = saved(_to_smallest(current), "links")
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
