"""Personal data, and the words around it that give it away.

Addresses, card and phone numbers are found by their form.  A word that keeps standing in texts with one
person's data and hardly anywhere else points at that person as the data does.  How much a word discloses
is measured over whole texts of the whole corpus: the pointwise mutual information of word and entity, as a
share of all the information that identifies the entity.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.llm.common import map_texts, saved, small_side
from petalcast.session import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
#: Characters on either side of an entity that tell copies of its passage from other passages.
NEAR_CHARS = 40


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, found from each ``@`` outwards, so long runs of letters cost no more than their length."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    return found


def passes_luhn(digits: str) -> bool:
    """Check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all entities in a text, by start and then kind."""
    found = [(s, 0, e) for s, e in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
               for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


def entities(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Hashes of each different entity of a text and of the passage that it first stands in."""
    out = {}
    for _, start, end in spans:
        entity = xxhash.xxh64_intdigest(text[start:end].lower()) - 2 ** 63
        passage = xxhash.xxh64_intdigest(text[max(0, start - NEAR_CHARS):end + NEAR_CHARS]) - 2 ** 63
        out.setdefault(entity, passage)
    return [{"entity": e, "passage": p} for e, p in out.items()]


def terms_beside(text: str) -> list[str]:
    """Different lower-case words of a text outside its entities."""
    parts, at = [], 0
    for _, start, end in personal_data(text):
        parts.append(text[at:start])
        at = max(at, end)
    return sorted({w.lower() for w in TERM.findall("\n".join([*parts, text[at:]]))})


def term_places(text: str, terms: list[str]) -> list[dict]:
    """Spans of every occurrence of the terms outside the text's entities."""
    wanted, found, spans, k = set(terms), [], [(s, e) for _, s, e in personal_data(text)], 0
    for m in TERM.finditer(text):
        while k < len(spans) and spans[k][1] <= m.start():
            k += 1
        if m[0].lower() in wanted and not (k < len(spans) and spans[k][0] < m.end()):
            found.append({"start": m.start(), "place": len(KINDS), "kind": "term", "end": m.end()})
    return found


def count_terms(texts: DataFrame) -> DataFrame:
    """``term_n``, the number of different texts with each term.  ``copies`` tells how many rows share a text."""
    def run(batches):
        for batch in batches:
            n = Counter()
            for text, copies in zip(*(c.to_pylist() for c in batch.columns)):
                for term in {w.lower() for w in set(TERM.findall(text or ""))}:
                    n[term] += 1 / copies
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.float64())], names=["term", "n"])

    parts = texts.select("text", "copies").mapInArrow(run, "term string, n double")
    return parts.groupBy("term").agg(F.round(F.sum("n"), 3).alias("term_n"))


def disclosing_terms(held: DataFrame, terms: DataFrame, counts: DataFrame, n_texts: int, min_texts: int, min_share: float) -> DataFrame:
    """(entity, term) pairs where the term discloses at least ``min_share`` of the entity's information.

    ``held`` has text_hash, entity, passage and entity_n, ``terms`` the terms of these texts.  Texts with the
    same passage around the entity count once, and the term must stand in ``min_texts`` others.
    """
    def information(n):
        return F.log(F.lit(float(n_texts)) / n)

    needed = min_share * information(F.col("entity_n"))
    # a term too common to disclose the entity even if all its texts had it goes before the pairs are counted
    pairs = terms.join(counts.where(F.col("term_n") >= min_texts), "term").join(held, "text_hash").where(
        (information(F.col("entity_n")) > 0) & (information(F.col("term_n")) >= needed))
    pairs = pairs.select("entity", "entity_n", "term", "term_n", "passage").distinct().groupBy(
        "entity", "entity_n", "term", "term_n").agg(F.count(F.lit(1)).alias("together"))
    mutual = F.log(F.col("together") * float(n_texts) / (F.col("term_n") * F.col("entity_n")))
    return pairs.where((F.col("together") >= min_texts) & (mutual >= needed)).select("entity", "term")


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_texts: int = 3,
                     min_share: float = 0.8) -> DataFrame:
    """Per document: its id, ``base`` and ``spans``, arrays of (start, place of kind, kind, end) in order.

    ``base`` holds the entities found by form, ``spans`` these and every occurrence of the terms that disclose
    one of them, as kind ``term``.  Offsets count characters.  NULL and empty texts have none.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("place", T.IntegerType()),
                                     T.StructField("kind", T.StringType()), T.StructField("end", T.IntegerType())]))
    entity = T.ArrayType(T.StructType([T.StructField("entity", T.LongType()), T.StructField("passage", T.LongType())]))

    def find(texts):
        for text in texts:
            spans = personal_data(text or "")
            yield [{"start": s, "place": KINDS.index(k), "kind": k, "end": e} for k, s, e in spans], entities(text or "", spans)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    rows = saved(map_texts(texts, ["doc_id", "text_hash"], "text", lambda: find,
                           [T.StructField("base", span), T.StructField("entities", entity)]), "personal-data")
    found = saved(rows.select("text_hash", F.inline("entities")).distinct(), "entities")
    often = found.groupBy("entity").agg(F.count_distinct("passage").alias("entity_n")).where(F.col("entity_n") >= min_texts)
    held = saved(found.join(often, "entity"), "recurring-entities")

    holders = small_side(saved(held.select("text_hash").distinct(), "texts-with-entities"))
    terms = map_texts(texts.join(holders, "text_hash"), ["text_hash"], "text", lambda: lambda part: ((terms_beside(t or ""),) for t in part),
                      [T.StructField("terms", T.ArrayType(T.StringType()))]).select("text_hash", F.explode("terms").alias("term"))
    copies = rows.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
    n_texts = copies.count()
    copies = small_side(saved(copies.where("copies > 1"), "copied-texts"))
    counts = count_terms(texts.join(copies, "text_hash", "left").withColumn("copies", F.coalesce("copies", F.lit(1))))
    disclosing = disclosing_terms(held, terms, counts, n_texts, min_texts, min_share)

    wanted = saved(held.join(disclosing, "entity").groupBy("text_hash").agg(F.collect_set("term").alias("terms")), "disclosing-terms")
    work = texts.join(small_side(wanted, list_col="terms"), "text_hash").select("text_hash", F.struct("text", "terms").alias("work"))
    marked = map_texts(work, ["text_hash"], "work", lambda: lambda part: ((term_places(w["text"] or "", w["terms"]),) for w in part),
                       [T.StructField("terms", span)]).dropDuplicates(["text_hash"])
    return rows.join(marked, "text_hash", "left").select("doc_id", "base", F.when(
        F.col("terms").isNotNull(), F.array_sort(F.concat("base", "terms"))).otherwise(F.col("base")).alias("spans"))


def sanitise(docs: DataFrame, disclosures: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with entities generalised to their kind, as in ``[email]``, and disclosing terms removed.

    Both tables have a unique doc_id; documents without disclosures keep their text.
    """
    def start():
        def clean(rows):
            for row in rows:
                text, spans = row["text"], row["spans"] or []
                out, at = [], 0
                for s in spans:
                    if s["start"] >= at:
                        out += [text[at:s["start"]], "" if s["kind"] == "term" else f"[{s['kind']}]"]
                    at = max(at, s["end"])
                yield (text and "".join(out) + text[at:],)

        return clean

    found = disclosures.select(F.col("doc_id").alias("found_id"), "spans")
    both = docs.join(found, docs["doc_id"] == F.col("found_id"), "left")
    both = both.select(*[docs[c] for c in docs.columns if c != text_col], F.struct(docs[text_col].alias("text"), "spans").alias("work"))
    keep = [c for c in docs.columns if c != text_col]
    return map_texts(both, keep, "work", start, [T.StructField(text_col, T.StringType())]).select(*docs.columns)


def run_disclosure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data and what gives it away in every document."""
    found = find_disclosures(read_table(spark, tables_dir, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [_count(k) for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def _count(kind: str):
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
