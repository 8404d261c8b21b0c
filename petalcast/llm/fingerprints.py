"""Near-duplicates by 64-bit SimHash fingerprints, found with tables of distances to reference fingerprints.

The references are the fingerprint without any bit and 32 with two neighbouring bits each.  A bit that
differs between two fingerprints moves their distances to the first reference apart by one, and beyond that
only the distance to the one reference that has the bit.  Fingerprints that differ in two bits therefore
agree on all but two of these 32 relative distances.  With the distances in four groups, they meet in at
least one of the six buckets of two groups.  Pairs in a bucket are discarded if any distance differs by more
than two; the fingerprints of the others are compared.

A bucket of many fingerprints would mean very many pairs.  Its members are linked another way that is as
exact: two fingerprints differ in at most two bits if and only if some 64-bit number is at most one bit away
from both, and a number has at most 65 such neighbours.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.llm.common import look_up, map_texts, saved, small_side
from petalcast.llm.components import components
from petalcast.session import read_table

N = 3
SEED = 42
#: Fingerprints that differ in at most this many bits are linked; the buckets are made for it.
MOST_BITS = 2
REFERENCES = np.array([0] + [3 << (2 * k) for k in range(32)], dtype=np.uint64)
GROUPS = list(combinations(range(4), 2))
#: Fingerprints of a bucket that are compared in pairs.
MOST_COMPARED = 4096
#: Sequences hashed at once.
AT_ONCE = 65536


def fingerprint(text: bytes | None, n: int = N) -> int:
    """SimHash of a UTF-8 text, as a signed number: a bit is set if over half of the hashes of its ``n``-word
    sequences have it.  A-Z count as a-z.  A text of fewer words is one sequence, one without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    count = len(words) - n + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, AT_ONCE):
        end = min(at + AT_ONCE, count)
        sequences = map(b" ".join, zip(*(words[at + k:end + k] for k in range(n))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, sequences, repeat(SEED)), dtype="<u8", count=end - at)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint (row) to each reference (column)."""
    return np.bitwise_count(prints.view(np.uint64)[:, None] ^ REFERENCES).astype(np.int8)


def buckets(table: np.ndarray) -> np.ndarray:
    """The six buckets (columns) of each row of a distance table."""
    relative = (table[:, 1:] - table[:, :1] + 2) // 2  # 0 to 2
    groups = relative.reshape(-1, 4, 8) @ (3 ** np.arange(8))
    return np.stack([(k * 3 ** 8 + groups[:, i]) * 3 ** 8 + groups[:, j] for k, (i, j) in enumerate(GROUPS)], axis=1)


def linked_pairs(bucket: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all linked pairs of fingerprints that share a bucket; rows are sorted by bucket."""
    table = distance_table(prints)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order].view(np.uint64), table[order]
    first, step, found = np.arange(len(order)), 1, []
    while len(first):
        first = first[first + step < len(order)]
        second = first + step
        near = (bucket[first] == bucket[second]) & (table[second, 0] - table[first, 0] <= MOST_BITS)
        first, second = first[near], second[near]
        kept = np.abs(table[first] - table[second]).max(axis=1, initial=0) <= MOST_BITS
        a, b = first[kept], second[kept]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= MOST_BITS
        found.append((order[a[same]], order[b[same]]))
        step += 1
    return tuple(np.concatenate(side) if found else np.zeros(0, dtype=np.int64) for side in zip(*found)) if found else (first, first)


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest one that the links (a, b) lead to."""
    reached = np.arange(n)
    while True:
        before = reached.copy()
        np.minimum.at(reached, a, before[b])
        np.minimum.at(reached, b, before[a])
        reached = reached[reached]
        if (reached == before).all():
            return reached


def _links_in_buckets(placed: DataFrame) -> DataFrame:
    """Links (a, b) between fingerprints of the same bucket: one to each group's first, not every pair."""
    def compare(batches):
        bucket, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def links(to: int):
            known, place = np.unique(prints[:to], return_inverse=True)
            a, b = linked_pairs(bucket[:to], prints[:to])
            root = smallest_linked(place[a], place[b], len(known))
            other = np.flatnonzero(root != np.arange(len(known)))
            return pa.RecordBatch.from_arrays([pa.array(known[other]), pa.array(known[root[other]])], names=["a", "b"])

        for batch in batches:
            bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole >= AT_ONCE:  # the last bucket may go on in the next batch
                yield links(whole)
                bucket, prints = bucket[whole:], prints[whole:]
        yield links(len(bucket))

    return placed.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "print").mapInArrow(compare, "a long, b long")


def _links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Links (a, b) between fingerprints that are at most one bit away from the same number."""
    around = F.expr("concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)))")
    near = prints.select("print", F.explode(around).alias("number")).groupBy("number").agg(F.collect_list("print").alias("near"))
    return near.where("size(near) > 1").select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different fingerprints ``print`` of at most ``MOST_BITS`` differing bits."""
    def place(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            found = buckets(distance_table(own))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(np.repeat(own, found.shape[1]))], names=["bucket", "print"])

    placed = saved(prints.select("print").mapInArrow(place, "bucket long, print long"), "buckets")
    crowded = small_side(saved(placed.groupBy("bucket").count().where(F.col("count") > MOST_COMPARED).select("bucket"), "crowded"))
    return _links_in_buckets(placed.join(crowded, "bucket", "left_anti")).union(
        _links_by_neighbours(placed.join(crowded, "bucket", "left_semi").select("print").distinct())).distinct()


def group_by_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest doc_id among all documents that links lead to, the document's own
    included.  NULL texts, empty ones and those of white space have fingerprint 0 and are linked like others.
    Documents without an id belong to their group too, but never name it.
    """
    def start():
        return lambda texts: ((fingerprint(t),) for t in texts)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = saved(map_texts(texts, ["doc_id"], "text", start, [T.StructField("print", T.LongType())]), "fingerprints")
    prints = saved(signed.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "prints")
    groups = components(fingerprint_links(prints))
    named = saved(prints.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", "copies", F.coalesce("root", "print").alias("root")), "groups")
    roots = named.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n_prints"))
    classes = saved(look_up(named, saved(roots, "roots"), ["root"], "n_prints").select("print", "component_id", "copies"), "classes")
    return look_up(signed, classes, ["print"], "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are nearly equal."""
    return group_by_fingerprint(read_table(spark, tables_dir, "documents"))
