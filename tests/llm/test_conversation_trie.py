"""The trie and its subtree totals against plain computations in Python."""

import hashlib
import random

import pytest

from petalcast.llm import conversation_trie
from petalcast.llm.conversation_trie import conversation_trie as build_trie
from petalcast.llm.tree_totals import subtree_totals
from tests.llm.texts import no_documents

SCHEMA = "conv_id long, turn long, role string, text string, node string, size long, depth string"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: 0 for node in members}
    leaves, saved = dict(children), dict(children)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]] += 1
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
        leaves[node] += not children[node]
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {node: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)) for node, m in members.items()}
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, m in members.items()}


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_trie_equals_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SLICE", 7)  # long conversations are cut into many slices
    monkeypatch.setattr(conversation_trie, "IDS_A_PIECE", 4)
    rng = random.Random(1)
    made = {c: [(rng.choice(["user", "bot"]), rng.choice(["a", "bé", ""])) for _ in range(rng.randrange(6))] for c in range(-3, 90)}
    long = [("user", str(k % 5)) for k in range(130)]
    made |= {100: long, 101: long[:70] + [("bot", "end")], 102: long, 103: long[:20]}
    made |= {200 + k: [("user", "hello"), ("bot", "hi")] for k in range(40)}
    rows = [(c, 3 * k if k else None, r, t, "x", 1, "y") for c, turns in made.items() for k, (r, t) in enumerate(turns)]
    rows = [(c, k, r, t or None, *rest) for c, k, r, t, *rest in rows] + [(None, 1, "user", "nobody", "x", 1, "y")]
    rng.shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in made] + [(None,), (5,)], "conv_id long")
    assert rows_of(build_trie(spark.createDataFrame(rows, SCHEMA), listed)) == plain_trie(made)


def test_equal_turn_numbers_and_repeated_rows_have_one_order(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "a", "x"), (2, 0, "a", "y")]
    for order in (rows, rows[::-1]):
        found = rows_of(build_trie(spark.createDataFrame(order, "conv_id long, turn long, role string, text string")))
        assert len(found) == 4 and all(r[0] == 1 and r[3] == 2 for r in found)


def test_no_conversations_no_nodes(spark):
    empty = no_documents(spark).selectExpr("doc_id AS conv_id", "doc_id AS turn", "text AS role", "text")
    assert build_trie(empty).count() == 0
    assert rows_of(build_trie(empty, spark.createDataFrame([(3,)], "conv_id long"))) == plain_trie({3: []})


@pytest.mark.parametrize("parent_of", [
    lambda k, rng: k - 1, lambda k, rng: 0, lambda k, rng: rng.randrange(k), lambda k, rng: max(0, k - 1 - k % 2), lambda k, rng: k // 2,
], ids=["chain", "star", "random", "caterpillar", "binary"])
def test_subtree_totals_of_every_shape(spark, parent_of):
    rng = random.Random(3)
    parents = {k: parent_of(k, rng) if k else None for k in range(160)}
    parents[160] = None  # a tree of one node
    depth, children, total = {}, dict.fromkeys(parents, 0), {k: k + 1 for k in parents}
    for k, p in parents.items():
        depth[k] = depth[p] + 1 if p is not None else 0
        if p is not None:
            children[p] += 1
    for k in sorted(parents, reverse=True):
        if parents[k] is not None:
            total[parents[k]] += total[k]
    tree = spark.createDataFrame([(k, p, depth[k], children[k], k + 1) for k, p in parents.items()],
                                 "node long, parent long, depth long, n_children long, worth long")
    assert rows_of(subtree_totals(tree, ["worth"])) == set(total.items())
