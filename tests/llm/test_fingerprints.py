"""Fingerprints and their links against comparing every pair."""

import random

import numpy as np
import pytest
import xxhash

from petalcast.llm import fingerprints
from petalcast.llm.fingerprints import fingerprint, fingerprint_links, group_by_fingerprint
from tests.llm.texts import odd_documents, words


def plain_fingerprint(text):
    """Bit by bit, from the definition."""
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\x0b", " ").replace("\x0c", " ")
    parts = [w for w in parts.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(parts[k:k + 3]) for k in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest print that each one reaches by links of at most two bits."""
    values = np.array(prints, dtype=np.int64).view(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    rank = np.argsort(np.argsort(prints))
    while True:
        best = np.where(near, rank, len(rank)).min(axis=1)
        if (best == rank).all():
            return best
        rank = best


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "Ä Öa b c d", "a b c a b c a b c", "x " * 500])
def test_fingerprint_equals_definition(text):
    assert fingerprint(text.encode()) % 2 ** 64 == plain_fingerprint(text)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = words(random.Random(2), 300)
    monkeypatch.setattr(fingerprints, "AT_ONCE", 7)
    assert fingerprint(text.encode()) % 2 ** 64 == plain_fingerprint(text)


@pytest.mark.parametrize("most_compared", [4096, 3], ids=["in pairs", "crowded buckets"])
def test_links_connect_what_comparing_all_pairs_connects(spark, monkeypatch, most_compared):
    monkeypatch.setattr(fingerprints, "MOST_COMPARED", most_compared)
    monkeypatch.setattr(fingerprints, "AT_ONCE", 50)
    rng = random.Random(5)
    prints = {0, 1, 2 ** 63, 2 ** 64 - 1, 2 ** 63 + 2 ** 62}
    for _ in range(60):
        now = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.add(now)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                now ^= 1 << bit
    prints = [p - 2 ** 64 if p >= 2 ** 63 else p for p in sorted(prints)]
    place = {p: k for k, p in enumerate(prints)}
    links = [(place[r.a], place[r.b]) for r in fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()]
    a, b = np.array(links).T
    found, expected = fingerprints.smallest_linked(a, b, len(prints)), plain_groups(prints)
    assert len({*zip(found, expected)}) == len(set(found)) == len(set(expected)) < len(prints)


def test_documents_get_the_smallest_id_of_their_group(spark):
    found = group_by_fingerprint(odd_documents(spark)).toPandas()
    assert len(found) == odd_documents(spark).count()
    empty = found[found.fingerprint == "0" * 16]
    assert {1, 2, 3} <= set(empty.doc_id.dropna()) and set(empty.component_id) == {1}
    assert set(found[found.doc_id.isin([6, 8])].component_id) == {6}
