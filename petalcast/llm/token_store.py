"""Token ids in compact binary blocks.

A store is a folder of Parquet files whose rows are blocks of documents in ascending id order.  A block
holds the token ids of its documents one after the other, two bytes each where the vocabulary allows, and
two Elias-Fano sequences: where each document ends, and the documents' ids.  Such a sequence needs about
two bits per entry more than the information in it, and gives single entries without being unpacked.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from array import array
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalcast.session import new_run_dir, read_table

#: Tokens after which a block ends; one document is never split.
BLOCK_TOKENS = 2_000_000
HEADER = "<QQBQ"
#: Every so many entries, the place of an entry's high part is noted.
SAMPLE = 256


def elias_fano(values: np.ndarray) -> bytes:
    """Pack a non-decreasing sequence of integers (int64 or uint64)."""
    if not len(values):
        return struct.pack(HEADER, 0, 0, 0, 0)
    first = values[:1].astype(np.uint64)
    rest = values.astype(np.uint64) - first
    n, last = len(rest), int(rest[-1])
    low_bits = max(0, (last // n).bit_length() - 1)
    places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
    high[places] = 1
    low = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
    return struct.pack(HEADER, n, int(first[0]), low_bits, len(low)) + places[::SAMPLE].astype("<u8").tobytes() + low.tobytes() + np.packbits(
        high, bitorder="little").tobytes()


def _parts(data: bytes):
    n, first, low_bits, low_size = struct.unpack_from(HEADER, data)
    samples = np.frombuffer(data, "<u8", -(-n // SAMPLE), struct.calcsize(HEADER))
    at = struct.calcsize(HEADER) + samples.nbytes
    return n, first, low_bits, samples, np.frombuffer(data, np.uint8, low_size, at), np.frombuffer(data, np.uint8, offset=at + low_size)


def elias_fano_all(data: bytes) -> np.ndarray:
    """The whole sequence, as int64."""
    n, first, low_bits, _, low, high = _parts(data)
    if not n:
        return np.zeros(0, dtype=np.int64)
    places = np.flatnonzero(np.unpackbits(high, bitorder="little"))
    values = (places - np.arange(n)).astype(np.uint64) << np.uint64(low_bits)
    if low_bits:
        bits = np.unpackbits(low, count=n * low_bits, bitorder="little").reshape(n, low_bits).astype(np.uint64)
        values |= (bits << np.arange(low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return (values + np.uint64(first)).astype(np.int64)


def elias_fano_select(data: bytes, i: int) -> int:
    """Entry ``i``, read from the sample before it on."""
    n, first, low_bits, samples, low, high = _parts(data)
    if not 0 <= i < n:
        raise IndexError(i)
    place, left = int(samples[i // SAMPLE]), i % SAMPLE
    at = place // 8
    bits = np.unpackbits(high[at:at + 1], bitorder="little")
    bits[:place % 8] = 0
    while (ones := int(bits.sum())) <= left:
        left -= ones
        at += 1
        bits = np.unpackbits(high[at:at + 1], bitorder="little")
    place = 8 * at + int(np.flatnonzero(bits)[left])
    start = i * low_bits
    window = int.from_bytes(low[start // 8:(start + low_bits + 7) // 8].tobytes(), "little") >> start % 8
    value = ((place - i) << low_bits | window & ((1 << low_bits) - 1)) + first
    return (value + 2 ** 63) % 2 ** 64 - 2 ** 63


#: Pattern of words none of which has white space or depends on what is around it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The letter that byte-level tokenizers write for each byte.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SIGNS = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str) -> tuple:
    """The tokenizer, the function that splits texts by ``WORDS`` (None if it splits otherwise), and texts that need all of it.

    Each Python process keeps it for its next tasks, as the memory that a tokenizer took is not all given back.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    cleaning = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    known = (cleaning == ["NFC", "Replace", "Lowercase"] and [s.get("type") for s in steps] == ["Split", "ByteLevel"]
             and steps[0]["pattern"] == {"Regex": WORDS} and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and not steps[1]["use_regex"]
             and not steps[1]["add_prefix_space"] and spec["model"]["type"] == "BPE")
    split = regex.compile(WORDS).findall if known else None
    # words with these depend on their neighbours: added tokens, and letters whose small form varies
    special = [*(t["content"] for t in spec.get("added_tokens", [])), "Σ", "İ"]
    return tokenizer, split, special


class Places(dict):
    """Place of each piece of text in ``ids``; a piece that is not there yet is encoded and added.

    It does not refer to the encoder that uses it, so both are freed as soon as a task is done with them.
    """

    def __init__(self, split, tokenize):
        self.split, self.tokenize = split, tokenize
        self.ids, self.ends = array("I"), array("q", [0])

    def add(self, ids) -> int:
        """Remember a list of ids and return its place."""
        self.ids.fromlist(ids)
        self.ends.append(len(self.ids))
        return len(self.ends) - 2

    def __missing__(self, piece: str) -> int:
        if piece.isalpha():
            words = None
        elif piece[:-1].isalpha() and piece[-1] in ".,;:?!":
            words = piece[:-1], piece[-1]
        else:
            words = self.split(piece)
        if words is None or words == [piece]:
            plain = words is None and piece.isascii()
            ids = [t.id for t in self.tokenize(piece if plain else "".join([SIGNS[b] for b in piece.encode("utf-8")]))]
        else:
            ids = []
            for word in words:
                at = self[word]
                ids += self.ids[self.ends[at]:self.ends[at + 1]]
        place = self[piece] = self.add(ids)
        return place


class WordEncoder:
    """Encodes texts with a tokenizer, looking up what it has met before.

    Byte-level BPE tokenizers split a text into words and encode each by itself.  For those that lower-case
    and split by ``WORDS``, texts are cut at spaces, and each different piece is split into words once and each
    different word encoded once.  Other tokenizers, and the rare texts whose words depend on more than the
    word, go through the whole tokenizer.
    """

    MAX_WORDS = 800_000

    def __init__(self, tokenizer_json: str):
        self.tokenizer, self.split, self.special = load_tokenizer(tokenizer_json)
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.places = Places(self.split, self.tokenizer.model.tokenize)

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the number of ids of each text."""
        if len(self.places.ends) > self.MAX_WORDS:
            self.clear()
        known, places, n_words = self.places, array("q"), []
        end = known.add([end_id])
        for text in texts:
            before = len(places)
            if text and (self.split is None or any(map(text.__contains__, self.special))):
                places.append(known.add(self.tokenizer.encode(text, add_special_tokens=False).ids))
            elif text:
                text = text if text.isascii() else unicodedata.normalize("NFC", text)
                places.extend(map(known.__getitem__, text.lower().replace("\n", " ").split(" ")))
            places.append(end)
            n_words.append(len(places) - before)
        chosen, ends = np.frombuffer(places, dtype=np.int64), np.frombuffer(known.ends, dtype=np.int64)
        starts, sizes = ends[chosen], ends[chosen + 1] - ends[chosen]
        total = np.cumsum(sizes)
        ids = np.frombuffer(known.ids, dtype=np.uint32)[np.repeat(starts - total + sizes, sizes) + np.arange(total[-1])]
        by_text = total[np.cumsum(n_words) - 1]
        return ids, np.diff(by_text, prepend=0)


BLOCKS = "part int, seq int, n_docs long, n_tokens long, n_without_id long, width int, tokens binary, ends binary, doc_ids binary"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the tokens of every text, in ascending order of id, to the new folder ``path``.

    The tokenizer file is read here and sent along, so executors don't need it.  NULL texts count as empty
    and have the end id only.  Rows without an id come first; rows that repeat an id are ordered by text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    top = max([*json.loads(tokenizer_json)["model"]["vocab"].values(), end_id]) if tokenizer_json else end_id
    width = 2 if top < 2 ** 16 else 4

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, seq, waiting, size = WordEncoder(tokenizer_json), 0, [], 0

        def block():
            ids = np.concatenate([w[0] for w in waiting])
            sizes, keys = np.concatenate([w[1] for w in waiting]), np.concatenate([w[2] for w in waiting])
            without = sum(w[3] for w in waiting)
            row = [TaskContext.get().partitionId(), seq, len(sizes), len(ids), without, width, ids.astype(f"<u{width}").tobytes(),
                   elias_fano(np.cumsum(sizes)), elias_fano(keys[without:])]
            return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row, types, strict=True)], names=names)

        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, 200)
                at += part.num_rows
                ids, sizes = encoder.encode(part.column(1).to_pylist(), end_id)
                keys = part.column(0)
                waiting.append((ids, sizes, keys.fill_null(0).to_numpy(zero_copy_only=False), keys.null_count))
                size += len(ids)
                if size >= block_tokens:
                    yield block()
                    seq, waiting, size = seq + 1, [], 0
        if waiting:
            yield block()

    names = [f.split()[0] for f in BLOCKS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, ``start`` (tokens of all documents before it) and ``tokens``, its ids
    as little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # running totals over tasks first, then over the blocks of one task: neither window is long
    sizes = blocks.select("part", "seq", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "seq", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("block_start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["tokens"], f"<u{row['width']}").astype("<u4")
                ends = elias_fano_all(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                keys = [None] * row["n_without_id"] + elias_fano_all(row["doc_ids"]).tolist()
                for at in range(0, len(ends), 1000):
                    piece = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[piece], type=pa.int64()), pa.array(row["block_start"] + starts[piece]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts[piece], ends[piece], strict=True)], type=pa.binary())],
                        names=["doc_id", "start", "tokens"])

    return blocks.join(starts, ["part", "seq"]).mapInArrow(run, "doc_id long, start long, tokens binary")


def find_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Columns doc_id and tokens (see ``read_tokens``) of the documents with the given ids.

    Ids are searched and boundaries taken in their packed form, so nothing of the other documents is unpacked.
    Ids that the store lacks have no row, repeated documents one each.
    """
    wanted = sorted(set(doc_ids))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, ends, width, found, at = row["doc_ids"], row["ends"], row["width"], [], 0
                n = row["n_docs"] - row["n_without_id"]
                for key in wanted:
                    at = bisect_left(range(n), key, lo=at, key=lambda i: elias_fano_select(keys, i))
                    while at < n and elias_fano_select(keys, at) == key:
                        entry = row["n_without_id"] + at
                        start = elias_fano_select(ends, entry - 1) if entry else 0
                        ids = np.frombuffer(row["tokens"], f"<u{width}", elias_fano_select(ends, entry) - start, start * width)
                        found.append((key, ids.astype("<u4").tobytes()))
                        at += 1
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*found), (pa.int64(), pa.binary()))],
                                                     names=["doc_id", "tokens"])

    return spark.read.schema(BLOCKS).parquet(f"{path}/blocks").mapInArrow(run, "doc_id long, tokens binary")


def run_token_store(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as tokens and list what the store holds: place, length and check sum of each."""
    return stored_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file, end_id)


def stored_tokens(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write ``docs`` to a new store and read it back as doc_id, start, n_tokens and ids_crc32.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless a file is given.
    """
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
