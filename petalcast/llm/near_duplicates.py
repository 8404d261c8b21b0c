"""Similarity join of documents on their word n-grams.

Equal texts are counted once.  Each different text gets MinHash values of its 5-word sequences; texts that
agree on all values of a band meet in a bucket, and every pair of a bucket is verified on the full n-gram
sets.  Large buckets are cut into blocks, and each pair of blocks is verified in a task of its own, so no
task holds a whole group and no pair is left out.  A pair is counted in the first band that it shares, and
only links per text and one link to the group's smallest text leave a task, never the pairs.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.llm.common import map_texts, saved, small_side
from petalcast.llm.components import components
from petalcast.session import read_table

N = 5
#: Texts of a bucket that are verified against each other, or against another block, in one task.
BLOCK = 512


def bands_and_rows(threshold: float, recall: float, noise: float = 0.1) -> tuple[int, int]:
    """The fewest rows, with as many bands as ``recall`` at ``threshold`` needs, that let at most the share
    ``noise`` of pairs at half the threshold meet."""
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= noise:
            break
    return bands, rows


class Grams:
    """N-gram sets of texts, as sorted arrays of 64-bit hashes.  Words are separated by white space; case
    does not count.  A text of fewer than ``n`` words is one n-gram, one without words has none."""

    def __init__(self, n: int = N):
        self.factors = [np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % 2 ** 64 | 1) for k in range(n)]
        self.words: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.words) > 250_000:
            self.words.clear()
        known, hashes = self.words, []
        for word in (text or "").lower().split():
            value = known.get(word)
            if value is None:
                value = known[word] = xxhash.xxh64_intdigest(word)
            hashes.append(value)
        if not hashes:
            return np.zeros(0, dtype=np.uint64)
        words = np.array(hashes, dtype=np.uint64)
        count = max(1, len(words) - len(self.factors) + 1)
        grams = np.zeros(count, dtype=np.uint64)
        for k, factor in enumerate(self.factors[:len(words)]):
            grams += words[k:k + count] * factor
            grams ^= grams >> np.uint64(29)
        return np.unique(grams * self.factors[0])


def signature_bands(grams: np.ndarray, bands: int, rows: int) -> list[int] | None:
    """One hash per band of the set's MinHash values; None for an empty set."""
    if not len(grams):
        return None
    draw = np.random.default_rng(7).integers(1, 2 ** 63, size=(2, bands * rows), dtype=np.uint64)
    lowest = np.full(bands * rows, 2 ** 64 - 1, dtype=np.uint64)
    for at in range(0, len(grams), 2048):
        part = grams[at:at + 2048, None]
        lowest = np.minimum(lowest, ((part ^ draw[1]) * (draw[0] | np.uint64(1))).min(axis=0))
    packed = lowest.reshape(bands, rows)
    return [xxhash.xxh64_intdigest(band.tobytes()) - 2 ** 63 for band in packed]


def linked(own: np.ndarray, sets: list[np.ndarray], bands: np.ndarray, band: int, threshold: float, within: bool) -> np.ndarray:
    """Which members of a bucket are similar, as a matrix; pairs that an earlier band holds are left out.

    ``own`` tells the members' blocks; unless ``within`` one block, only pairs across blocks count.
    """
    m, sizes = len(sets), np.array([len(s) for s in sets])
    grams, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    member = np.repeat(np.arange(m), sizes)[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((m, m), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 16384):
        low, high = np.searchsorted(column, [at, at + 16384])
        holds = np.zeros((m, min(16384, int(column[-1]) + 1 - at)), dtype=np.float32)
        holds[member[low:high], column[low:high] - at] = 1
        common += holds @ holds.T
    alike = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-3
    for k in range(band):
        alike &= bands[:, k, None] != bands[:, k]
    if not within:
        alike &= own[:, None] != own
    np.fill_diagonal(alike, False)
    return alike


def smallest_reached(alike: np.ndarray) -> np.ndarray:
    """For each member the first one that links lead to."""
    reached = np.arange(len(alike))
    while True:
        nearest = np.minimum(reached, np.where(alike, reached, len(alike)).min(axis=1))
        nearest = nearest[nearest]
        if (nearest == reached).all():
            return reached
        reached = nearest


def verify(candidates: DataFrame, threshold: float) -> DataFrame:
    """Links of each text and one text of its group, from (node, copies, bands, buckets, text) rows."""
    spread_type = "band int, bucket long, i int, j int, own int, node binary, copies long, bands binary, grams binary"
    names = [f.split()[0] for f in spread_type.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]

    def spread(batches):
        grams_of = Grams()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = []
                for r in batch.slice(at, 100).to_pylist():
                    grams = grams_of(r["text"]).astype(np.uint32)  # 32 bits tell the n-grams of a bucket apart
                    data, bands = np.unique(grams).tobytes(), np.array(r["bands"], dtype=np.int64).tobytes()
                    for b in r["buckets"]:
                        own = int.from_bytes(r["node"][:4], "little") % b["blocks"]
                        rows += [(b["band"], b["bucket"], min(own, other), max(own, other), own, r["node"], r["copies"], bands, data)
                                 for other in range(b["blocks"])]
                        if len(rows) >= 2000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

    def one_by_one(batches):
        for batch in batches:
            yield from zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)))

    def check(batches):
        out = []
        for (band, _, i, j), group in groupby(one_by_one(batches), key=lambda r: r[:4]):
            members = sorted({r[5]: r for r in group}.values(), key=lambda r: r[5])
            if len(members) > 1:
                alike = linked(np.array([r[4] for r in members]), [np.frombuffer(r[8], np.uint32) for r in members],
                               np.array([np.frombuffer(r[7], np.int64) for r in members]), band, threshold, i == j)
                links = alike @ np.array([r[6] for r in members])
                roots = smallest_reached(alike)
                out += [(members[k][5], members[roots[k]][5], int(links[k])) for k in np.flatnonzero(links)]
            if len(out) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "root", "links"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "root", "links"])

    keys = ["band", "bucket", "i", "j"]
    met = candidates.mapInArrow(spread, spread_type).repartition(*keys).sortWithinPartitions(*keys)
    return met.mapInArrow(check, "node binary, root binary, links long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                    recall: float = 0.995) -> DataFrame:
    """One row per document: doc_id, ``node`` (which text it has), ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id among all documents that links lead to, and ``n_links`` the number of
    other documents whose n-gram sets have a Jaccard similarity of at least ``threshold``, equal texts
    included.  A pair at the threshold is found with probability ``recall``, more similar ones more
    surely.  Documents without words are linked to none.
    """
    bands, rows = bands_and_rows(threshold, recall)

    def start():
        grams = Grams()
        return lambda texts: ((signature_bands(grams(t), bands, rows),) for t in texts)

    node = F.unhex(F.md5(F.col(text_col).cast("binary")))
    texts = docs.select(F.col(id_col).alias("doc_id"), node.alias("node"), F.col(text_col).alias("text"))
    signed = saved(map_texts(texts, ["doc_id", "node"], "text", start, [T.StructField("bands", T.ArrayType(T.LongType()))]), "signatures")
    nodes = saved(signed.where("bands IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "texts")
    placed = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = placed.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    # a bucket with the same members as one of an earlier band has nothing new
    buckets = buckets.groupBy("members", "n").agg(F.min(F.struct("band", "bucket")).alias("b")).select(
        "b.band", "b.bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    wanted = placed.join(buckets, ["band", "bucket"]).groupBy("node").agg(
        F.collect_list(F.struct("band", "bucket", "blocks")).alias("buckets"))
    wanted = small_side(saved(wanted.join(nodes, "node"), "candidates"), 200_000).withColumnRenamed("node", "wanted")
    candidates = texts.join(wanted, (F.col("doc_id").eqNullSafe(F.col("first_id"))) & (F.col("node") == F.col("wanted"))).select(
        "node", "copies", "bands", "buckets", "text")
    links = saved(verify(candidates, threshold), "verified")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = groups.join(nodes.select("node", "first_id"), "node")
    classes = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    near = named.join(classes, "root").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node").select(
        "node", "class_id", "links")
    known = saved(nodes.select("node", "first_id", "copies").join(near, "node", "left").where("copies > 1 OR links > 0"), "classes")
    return signed.select("doc_id", "node").join(small_side(known), "node", "left").select(
        "doc_id", "node", F.coalesce("class_id", "first_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (with doc_id and text) with one document of each group of near-duplicates: its smallest id."""
    found = saved(near_duplicates(docs, **options), "near-duplicates")
    dropped = small_side(found.where("class_id <> doc_id OR doc_id IS NULL AND class_id IS NOT NULL").select(
        F.col("doc_id").alias("dropped_id"), F.col("node").alias("dropped")))
    same = F.expr("doc_id <=> dropped_id") & (F.unhex(F.md5(docs["text"].cast("binary"))) == F.col("dropped"))
    kept = docs.join(dropped, same, "left_anti")
    repeated = found.where("n_links > 0").groupBy("doc_id", "node").count().where("count > 1")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated.limit(1).count() else kept


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that repeat each other nearly or fully."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")
