"""Draw the documents that read most like a target corpus, with chance.

Every word falls into one of a fixed number of buckets, whose gains (how much more often the target uses
them) fit into one array.  A document's weight is the mean gain of its features; Gumbel noise from its id
turns the highest scores into a sample without replacement.  The exact cut is found by a weighted median of
medians: each partition tells the median of what it has left, and the median of these, weighted by what is
left, discards at least a quarter of all keys per pass.  Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.llm.common import map_texts, saved
from petalcast.llm.decontaminate import plain_words
from petalcast.session import read_table

#: Stands for a missing id, which comes last.
LAST = 2 ** 63 - 1


class Buckets(dict):
    """Bucket of each feature, remembered for the frequent ones."""

    def __init__(self, n_buckets: int, most_words: int):
        self.n_buckets, self.most_words = n_buckets, most_words

    def __missing__(self, feature: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[feature] = zlib.crc32(feature) % self.n_buckets
        return found

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all runs of 1 to ``most_words`` words."""
        words = plain_words(text or "")
        parts = [np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))]
        for n in range(2, self.most_words + 1):
            runs = map(b" ".join, zip(*(words[k:] for k in range(n))))
            parts.append(np.fromiter(map(self.__getitem__, runs), dtype=np.int64))
        return len(words), np.concatenate(parts)


def count_buckets(texts: DataFrame, text_col: str, n_buckets: int, most_words: int) -> np.ndarray:
    """Occurrences of each bucket in all texts."""
    def run(batches):
        known, total = Buckets(n_buckets, most_words), np.zeros(n_buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, known.of(text.as_py())[1], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    found = texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy(dtype=np.int64)] = found["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    s, t, n = source.astype(np.float64), target.astype(np.float64), len(source)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def score_documents(docs: DataFrame, target: DataFrame, id_col: str, text_col: str, target_col: str, n_buckets: int,
                    most_words: int, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    gains = bucket_gains(count_buckets(docs, text_col, n_buckets, most_words), count_buckets(target, target_col, n_buckets, most_words))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def start():
        known, values = Buckets(n_buckets, most_words), shared.value

        def weigh(texts):
            for text in texts:
                n_words, found = known.of(text)
                yield n_words, len(found), int(values[found].sum()) // len(found) if len(found) else 0
        return weigh

    weighed = map_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), ["doc_id"], "text", start,
                        [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    u = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(u))))


def weighted_median(sizes: np.ndarray, keys: list[tuple[int, int]]) -> tuple[int, int]:
    """The key up to which the keys in order hold half of all sizes."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    half = np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)
    return keys[order[half]]


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The ``k``-th smallest (a, b) of ``keys``, which has at least ``k`` rows.

    Each pass compares the keys with a pivot and brings one row per partition and side to the driver.  What
    is left is written anew whenever three quarters of it are gone.
    """
    def sides(pivot):
        def run(batches):
            tables = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
            if not tables:
                return
            a, b = np.concatenate(tables, axis=1)
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            side = np.zeros(len(a), dtype=np.int64)
            if pivot:
                side = np.sign((a > pivot[0]).astype(int) - (a < pivot[0]) + (a == pivot[0]) * ((b > pivot[1]).astype(int) - (b < pivot[1])))
            found, starts, sizes = np.unique(side, return_index=True, return_counts=True)
            middle = starts + (sizes - 1) // 2
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, sizes, a[middle], b[middle])], names=["side", "n", "a", "b"])
        return run

    pivot, left, written = None, keys, None
    while True:
        medians = left.mapInArrow(sides(pivot), "side long, n long, a long, b long").toPandas()
        sizes = medians.groupby("side")["n"].sum()
        below, same = sizes.get(-1, 0), sizes.get(0, 0)
        side = 0
        if pivot:
            if below < k <= below + same:
                return pivot
            side = -1 if k <= below else 1
            k -= 0 if side < 0 else below + same
            sign = "<" if side < 0 else ">"
            left = left.where(f"a {sign} {pivot[0]} OR a = {pivot[0]} AND b {sign} {pivot[1]}")
        rest = sizes[side]
        written = written or rest
        if 4 * rest < written:
            left, written = saved(left, "left-keys"), rest
        medians = medians[medians["side"] == side]
        pivot = weighted_median(medians["n"].to_numpy(), list(zip(medians["a"].tolist(), medians["b"].tolist())))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the order of columns, sorted across all tasks."""
    placed = saved(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", 33).alias("part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n"))  # one row per task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn(
        "rank", F.col("offset") + F.col("place").bitwiseAND(F.lit(2 ** 33 - 1)) + 1).drop("part", "offset", "place")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             percent: int = 10, least_words: int = 20, n_buckets: int = 10_000, most_words: int = 1, seed: int = 2024) -> DataFrame:
    """Every document's doc_id, n_words, n_features, weight, score and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in 100 are drawn, rounded down: those
    of the highest scores, ties going to the smaller id, missing ids last.  ``rank`` is NULL for all others.
    NULL and empty texts have no features and weigh 0.  Rows that are equal in score and id are drawn one by one.
    """
    scored = saved(score_documents(docs, target, id_col, text_col, target_col, n_buckets, most_words, seed).withColumns(
        {"a": -F.col("score"), "b": F.coalesce(F.col("doc_id"), F.lit(LAST))}), "scores")
    eligible = F.col("n_words") >= least_words
    n_drawn = scored.where(eligible).count() * percent // 100
    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    if not n_drawn:
        return scored.select(*names, F.lit(None).cast("long").alias("rank"))
    a, b = cutoff_key(scored.where(eligible).select("a", "b"), n_drawn)
    wins = eligible & F.expr(f"a < {a} OR a = {a} AND b <= {b}")
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank")  # the last key may be there several times
    winners = ranked(scored.where(wins), ["a", "b", "n_words", "weight"]).select(*names, rank)
    return winners.union(scored.where(~wins).select(*names, F.lit(None).cast("long")))


def run_importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of all documents towards the language of the benchmark."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
