"""Trie of conversations: which openings they share, and what storing each opening once would save.

A node is a distinct sequence of first turns.  Its key is the running exclusive-or of one 128-bit hash per
place and turn, so conversations are never gathered in one place, and a very long one is hashed in slices.
Subtree totals come from parallel tree contraction, see ``tree_totals``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalcast.llm.common import look_up, saved
from petalcast.llm.tree_totals import subtree_totals

#: Turn numbers of a conversation that one task orders at once.
SLICE = 4096
#: Range of conversation ids that are listed in one piece.
IDS_A_PIECE = 1024


def running(turns: DataFrame, order: list[Column], fold: Callable, join: Callable, **values: Column) -> DataFrame:
    """``turns`` with running totals of ``values`` along each conversation.

    ``fold`` is the aggregate function and ``join`` adds two of its results.  The totals of a slice of turn
    numbers are built in one task and those of the slices before it are added, so long conversations are split.
    """
    turns = turns.withColumns({"slice": F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-2 ** 62))} | values)
    up_to_here = Window.partitionBy("conv_id", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = turns.groupBy("conv_id", "slice").agg(*[fold(v).alias(v) for v in values])
    before = slices.select("conv_id", "slice", *[fold(v).over(earlier).alias(f"before {v}") for v in values]).where(
        F.col(f"before {next(iter(values))}").isNotNull())
    totals = turns.withColumns({v: fold(v).over(up_to_here) for v in values})
    return totals.join(before, ["conv_id", "slice"], "left").withColumns(
        {v: join(F.col(v), F.coalesce(f"before {v}", F.lit(0))) for v in values}).drop("slice", *[f"before {v}" for v in values])


def numbered(turns: DataFrame, ties: list[str]) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, from 1: by turn, NULL first, then by ``ties``."""
    return running(turns, [F.col("turn").asc_nulls_first(), *ties], F.sum, Column.__add__, place=F.lit(1))


def hash_id_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids of each node (x, y).

    Lists are sorted in pieces of bounded size; one task then reads a node's pieces one after the other.
    """
    def digest(batches):
        now, sha, found = None, None, []
        for batch in batches:
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if node != now:
                    if now:
                        found.append((*now, sha.hexdigest()))
                    now, sha = node, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["x", "y", "ends_sha256"])
                found = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*now, sha.hexdigest())], names=["x", "y", "ends_sha256"])

    pieces = ends.groupBy("x", "y", F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("x", "y").sortWithinPartitions("x", "y", "piece").select("x", "y", "ids").mapInArrow(
        digest, "x long, y long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by number, NULL first; of those with the same number, the order depends only on what
    they say.  NULL role and text count as empty.  Turns without a conv_id belong to no conversation.
    ``conversations`` may list conv_ids that have no turns; they end at the root.  Without conversations
    there is no node.

    Columns: ``conv_id``, the smallest conversation that starts with the node's turns; ``depth``, their number;
    ``parent_conv_id``, the parent's conv_id (NULL for the root); ``n_convs``, conversations that start so;
    ``n_children``; ``n_leaves`` of its subtree; ``saved_tokens``, the UTF-8 bytes that storing each turn of
    the subtree once would save; ``ends_sha256``, a hash of the conv_ids that end here.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = saved(turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
        F.octet_length(text).cast("long").alias("size")), "turns")
    placed = saved(numbered(said, ["a", "b"]), "places")
    mark = [F.xxhash64("place", "a", "b"), F.xxhash64("b", "place", "a")]
    paths = saved(running(placed, ["place"], F.bit_xor, Column.bitwiseXOR, x=mark[0], y=mark[1]).select(
        "conv_id", "place", "size", "x", "y", F.col("x").bitwiseXOR(mark[0]).alias("px"), F.col("y").bitwiseXOR(mark[1]).alias("py")), "paths")

    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct("x", "y"), "place").alias("end")).select("conv_id", "end.x", "end.y")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long")))
    ends = saved(ends, "ends")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        zero.alias("x"), zero.alias("y"), "conv_id", "n_convs", zero.alias("depth"), zero.alias("size"), none.alias("px"), none.alias("py"))
    nodes = paths.groupBy("x", "y").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("place").alias("depth"),
                                        F.max("size").alias("size"), F.max("px").alias("px"), F.max("py").alias("py"))
    children = nodes.groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.union(root.select(*nodes.columns)).join(children, ["x", "y"], "left").join(hash_id_lists(ends), ["x", "y"], "left").select(
        F.monotonically_increasing_id().alias("node"), "x", "y", "px", "py", "conv_id", "depth", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        F.when(F.col("n_children") > 0, 0).otherwise(1).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "nodes")

    parents = nodes.where("n_children > 0").select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("node").alias("parent"),
                                                   F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("asked"))
    linked = look_up(nodes.where("depth > 0"), parents, ["px", "py"], "asked").drop("asked")
    linked = saved(linked.unionByName(nodes.where("depth = 0").withColumns({"parent": none, "parent_conv_id": none})), "linked-nodes")
    totals = subtree_totals(linked, ["n_leaves", "saved_tokens"])
    return linked.drop("n_leaves", "saved_tokens").join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
