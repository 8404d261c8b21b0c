"""Find passages of benchmark items in documents.

All 10-word windows of all items form one Aho-Corasick automaton over word numbers.  Each document is
read once, however many items there are, and what matches is mapped back to its original characters.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.llm.common import map_texts
from petalcast.session import read_table

#: Letters and digits of ASCII and everything beyond ASCII; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WINDOW = 10


def plain_words(text: str) -> list[bytes]:
    """Normalised words as UTF-8, in order."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def item_windows(items: list[tuple[str, str]], window: int = WINDOW) -> dict[tuple[bytes, ...], set[str]]:
    """Windows of ``window`` words with the ids of the items that hold them; a shorter item is one window."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[at:at + window]), set()).add(item_id)
    return found


def scanner(items: list[tuple[str, str]], window: int = WINDOW):
    """A function from a list of words to the matches: (first word, end word, item ids)."""
    import ahocorasick

    windows = item_windows(items, window)
    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, ids in windows.items():
        automaton.add_word(tuple(numbers.setdefault(w, len(numbers) + 1) for w in words), (len(words), ids))
    automaton.make_automaton()

    def scan(words: list[bytes]) -> list[tuple[int, int, set[str]]]:
        if not windows or not words:
            return []
        sequence = tuple([numbers.get(w, 0) for w in words])
        return [(end + 1 - n, end + 1, ids) for end, (n, ids) in automaton.iter(sequence)]

    return scan


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                        words_at_once: int = 2_000_000) -> DataFrame:
    """Columns ``keep`` of each document with n_words, n_hit, items and spans.

    ``n_hit`` counts the words inside any window of any item, ``items`` the ids of the items found, as
    sorted strings, and ``spans`` the hit passages as characters of the original text.  NULL texts have no
    words, items without words match nothing, and items without an id mark words but aren't listed.  A
    benchmark is small; one of more than ``words_at_once`` words is scanned for in parts, one automaton at
    a time, so that memory stays bounded.
    """
    parts: list[list[tuple[str, str]]] = [[]]
    size = 0
    rows = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    for row in rows.orderBy("item", "text").toLocalIterator():
        size += row["text"].count(" ") + 1
        if parts[-1] and size > words_at_once:
            parts.append([])
            size = 0
        parts[-1].append((row["item"], row["text"]))

    def start():
        only = scanner(parts[0], window) if len(parts) == 1 else None

        def find(texts):
            documents = [plain_words(text or "") for text in texts]
            matches: list[list] = [[] for _ in texts]
            for part in parts:
                scan = only or scanner(part, window)
                for found, words in zip(matches, documents, strict=True):
                    found += scan(words)
            for text, words, found in zip(texts, documents, matches, strict=True):
                if not found:
                    yield len(words), 0, [], []
                    continue
                runs = merged([(a, b) for a, b, _ in found])
                places = [m.span() for m in WORD.finditer(text)]
                yield (len(words), sum(b - a for a, b in runs), sorted(set().union(*(ids for _, _, ids in found)) - {""}),
                       [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs])

        return find

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    return map_texts(docs, keep, text_col, start, [
        T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", T.ArrayType(span))])


def keep_clean(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold any window of any benchmark item."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"))
    return find_benchmark_text(rows, benchmark, ["doc"], **options).where("n_hit = 0").select("doc.*")


def run_decontaminate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look for every benchmark item in every document."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")
