"""The sample against plain computations, and the exact cut against sorting."""

import hashlib
import math
import random
import re
import zlib

import pytest

from petalcast.llm.importance_sample import cutoff_key, resample
from tests.llm.texts import no_documents, odd_documents, words


def plain_sample(docs, target, most_words=1, n_buckets=50):
    """{doc_id: (n_features, weight, score, rank)} from the definition."""
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[k:k + n]) for n in range(1, most_words + 1) for k in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(r.encode()) % n_buckets for r in runs]

    s, t = [0] * n_buckets, [0] * n_buckets
    for counts, texts in ((s, docs.values()), (t, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + n_buckets) / ((s[b] + 1) * (sum(t) + n_buckets)))) for b in range(n_buckets)]
    rows, keys = {}, []
    for doc_id, text in docs.items():
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            keys.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(keys)[:len(keys) // 10], start=1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(r) for doc_id, r in rows.items()}


@pytest.mark.parametrize("most_words", [1, 3])
def test_sample_equals_plain_computation(spark, most_words):
    rng = random.Random(6)
    docs = {k: words(rng, rng.choice([0, 5, 19, 20, 21, 80]), "abCÄ-é") for k in range(400)} | {900: None, 901: "x " * 40, 902: "x " * 40}
    target = [words(rng, 60, "abc") for _ in range(9)] + [None, ""]
    found = resample(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(7),
                     spark.createDataFrame([(t,) for t in target], "text string"), n_buckets=50, most_words=most_words)
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert rows == plain_sample(docs, target, most_words)


@pytest.mark.parametrize("spread", [1, 3, 10_000], ids=["all equal", "many ties", "few ties"])
def test_cut_is_the_kth_key(spark, spread):
    rng = random.Random(spread)
    keys = [(rng.randrange(spread) - spread // 2, rng.randrange(spread)) for _ in range(1500)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(5)
    for k in (1, 2, 700, 1499, 1500):
        assert cutoff_key(table, k) == sorted(keys)[k - 1]


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = resample(docs.union(docs), docs, percent=50).toPandas()
    assert len(found) == 2 * docs.count()
    drawn = sorted(found["rank"].dropna())
    assert drawn == list(range(1, len(drawn) + 1)) and len(drawn) == (found.n_words >= 20).sum() // 2
    assert resample(no_documents(spark), docs).count() == 0
