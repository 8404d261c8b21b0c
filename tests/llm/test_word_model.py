"""Word probabilities against a plain computation, and documents that only their words give away."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from petalcast.llm import kneser_ney, word_model
from tests.llm.texts import words


def plain_log_p(trusted, texts):
    """Interpolated Kneser-Ney over word pairs, word by word."""
    def discount(counts):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        d = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.01), k) if n[k] else 0.5 for k in (1, 2, 3)]
        return lambda c: d[min(c, 3) - 1]

    split = lambda text: ["|", *text.lower().split(), "|"]
    pairs = Counter(p for t in trusted for p in zip(split(t), split(t)[1:]))
    alone = Counter(b for _, b in pairs)
    d1, d2 = discount(alone), discount(pairs)
    unseen = sum(map(d1, alone.values())) / len(pairs) / (len(alone) + 1)

    def p(a, b):
        lower = (alone[b] - d1(alone[b])) / len(pairs) + unseen if b in alone else unseen
        follow = [c for (x, _), c in pairs.items() if x == a]
        if not follow:
            return lower
        seen = pairs[a, b] - d2(pairs[a, b]) if pairs[a, b] else 0
        return (seen + sum(map(d2, follow)) * lower) / sum(follow)

    return [sum(math.log(p(a, b)) for a, b in zip(split(t), split(t)[1:])) for t in texts]


def test_sums_of_weights_are_log_probabilities(spark):
    rng = random.Random(3)
    trusted, texts = ([words(rng, 60, "abc") for _ in range(n)] for n in (12, 9))
    weights, unseen = word_model.gram_weights(spark.createDataFrame([(t,) for t in trusted], "text string"))
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1])), "text_hash long, text string").withColumn(
        "text_hash", F.col("text_hash") % len(texts)).withColumn("trust", F.lit(0))
    found = {r.text_hash: r for r in word_model.score_words(docs, weights, unseen, 1).collect()}
    assert [found[k].word_log_p for k in range(len(texts))] == pytest.approx(plain_log_p(trusted, texts), rel=1e-5)
    assert all(found[k].n_words == 61 for k in range(len(texts)))


def test_word_of_distrusted_documents_rejects_normal_prose(spark):
    # made up for the test: "grumbo" stands for an insult
    rng = random.Random(5)
    rows = [(k, words(rng, 80) + (" Grumbo, " if k % 3 == 0 else " ") + words(rng, 80), "en") for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled = docs.where("doc_id < 180")
    found = kneser_ney.keep_good(docs, labelled.where("doc_id % 3 > 0"), distrusted_ids=labelled.where("doc_id % 3 = 0"))
    kept = {r.doc_id for r in found.collect()}
    assert not any(k % 3 == 0 for k in kept) and len(kept) > 0.9 * 160


def test_a_shard_is_never_unpacked_whole():
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(1000)) for _ in range(400)]
    packs = list(word_model.pack_grams(list(range(400)), [0] * 400, pa.array(texts), 1, range(1)))
    table, model = pa.Table.from_pylist(packs, schema=word_model.PACK), pa.table({"g": pa.array([], pa.int64()), "w": pa.array([], pa.float32())})
    tracemalloc.start()
    found = word_model.sum_weights(table, model, 1, -1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n_words"].tolist() == [1001] * 400
    assert peak < 800_000 * sum(np.dtype(kind).itemsize for kind in word_model.RANGE.values())
