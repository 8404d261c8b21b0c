"""Totals over every subtree of a forest by parallel tree contraction.

Each round rakes all leaves into their parents and compresses chains: a node with one child takes that
child's place when the child has only one itself.  A chain loses a third to half of its nodes per round, so
even a very deep tree is gone after few rounds, and the rounds together move a few times the nodes of the first.
Compressed nodes note what their parent held then; from that and the parent's total theirs follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalcast.llm.common import saved


def _rake(live: DataFrame, values: list[str]) -> DataFrame:
    """Inner nodes with their leaves' values added, the number of children left, and one of those.

    Leaves are added up before they are shuffled, so a node may have any number of them.
    """
    leaf = F.col("n_children") == 0
    up = live.where("parent IS NOT NULL").groupBy("parent").agg(
        F.count_if(~leaf).alias("left"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
        F.max(F.when(~leaf, F.col("rank"))).alias("child_rank"),
        *[F.sum(F.when(leaf, F.col(v)).otherwise(0)).alias(f"raked {v}") for v in values]).withColumnRenamed("parent", "of")
    return live.where(~leaf).join(up, F.col("node") == F.col("of")).select(
        "node", "parent", "rank", F.col("left").alias("n_children"), "child", "child_rank",
        *[(F.col(v) + F.col(f"raked {v}")).alias(v) for v in values])


def _compress(inner: DataFrame, values: list[str]) -> DataFrame:
    """Nodes that their parents take in: those that rank lower than the parent and the child, so that no two
    of them are neighbours.  ``before`` is what the parent held."""
    def lower(rank: str, node: str) -> Column:
        return (F.col("rank") < F.col(rank)) | ((F.col("rank") == F.col(rank)) & (F.col("node") < F.col(node)))

    single = inner.where("n_children = 1")
    above = single.select(F.col("child").alias("node"), F.col("node").alias("into"), F.col("rank").alias("into_rank"),
                          *[F.col(v).alias(f"before {v}") for v in values])
    return single.join(above, "node").where(lower("into_rank", "into") & lower("child_rank", "child")).select(
        "node", "into", "child", *values, *[f"before {v}" for v in values])


def _without(inner: DataFrame, merged: DataFrame, values: list[str]) -> DataFrame:
    """What is left after the parents took in the ``merged`` nodes with their values and their child."""
    none, zeros = F.lit(None).cast("long"), [F.lit(0).cast("long").alias(v) for v in values]
    changes = merged.select(F.col("into").alias("changed"), none.alias("new_parent"), F.lit(False).alias("gone"), *values).union(
        merged.select("child", "into", F.lit(False), *zeros)).union(merged.select("node", none, F.lit(True), *zeros))
    changes = changes.groupBy("changed").agg(F.max("new_parent").alias("new_parent"), F.max("gone").alias("gone"),
                                             *[F.sum(v).alias(f"more {v}") for v in values])
    return inner.join(changes, F.col("node") == F.col("changed"), "left").where("gone IS NULL OR NOT gone").select(
        "node", F.coalesce("new_parent", "parent").alias("parent"), "rank", "n_children",
        *[(F.col(v) + F.coalesce(f"more {v}", F.lit(0))).alias(v) for v in values])


def _expand(merged: DataFrame, known: DataFrame, values: list[str]) -> DataFrame:
    """Totals of compressed nodes: the total of the node that took them in, less what that held before.

    That node may have been taken in later itself; each pass doubles the steps that are followed at once.
    """
    while True:
        later = merged.select(F.col("node").alias("into"), F.col("into").alias("next"), *[F.col(f"before {v}").alias(f"later {v}") for v in values])
        merged = saved(merged.join(later, "into", "left").select(
            "node", F.coalesce("next", "into").alias("into"), F.col("next").isNotNull().alias("moved"),
            *[(F.col(f"before {v}") + F.coalesce(f"later {v}", F.lit(0))).alias(f"before {v}") for v in values]), "expanded")
        if not merged.where("moved").limit(1).count():
            break
    whole = known.withColumnRenamed("node", "into")
    return merged.join(whole, "into").select("node", *[(F.col(v) - F.col(f"before {v}")).alias(v) for v in values])


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of the whole-number columns ``values`` over its subtree, itself included.

    ``tree`` has node and parent (long; NULL for a root), depth (from 0 at a root), n_children and ``values``.
    """
    by_depth = F.col("depth").bitwiseAND(-F.col("depth"))  # every other node of an untouched chain ranks lowest
    live = saved(tree.select("node", "parent", by_depth.cast("long").alias("rank"), F.col("n_children").cast("long").alias("n_children"),
                             *[F.col(v).cast("long").alias(v) for v in values]), "tree")
    raked, merged = [], []
    while not live.isEmpty():
        raked.append(live.where("n_children = 0").select("node", *values))
        inner = saved(_rake(live, values), "raked")
        merged.append(saved(_compress(inner, values), "compressed"))
        by_chance = F.xxhash64("node", F.lit(len(merged)))  # shortens what chains are left in any order of depths
        live = saved(_without(inner, merged[-1], values).withColumn("rank", by_chance), "tree")
    if not raked:
        return live.select("node", *values)
    known = reduce(DataFrame.union, raked)
    return known.union(_expand(reduce(DataFrame.union, merged), known, values))
