"""Quality classifier: perplexity under an n-gram model of trusted text.

An interpolated modified Kneser-Ney model over letters is fitted to trusted documents.  Counting, discounts
and back-off weights are DataFrame aggregations and joins of count tables.  There are 48 letter classes, so
the table of all four-letter probabilities has a fixed size, which every task can hold.  Letters judge the
form of a text; a second model judges its words, see ``word_model``.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.llm.common import map_texts, saved, small_side
from petalcast.llm.word_model import gram_weights, score_words
from petalcast.session import read_table

CLASSES = 48
ORDER = 4
#: Letters' worth of average text that a document's mean is blended with, so short ones aren't judged by chance.
PRIOR_LETTERS = 60
#: The same in words.
PRIOR_WORDS = 12


def letter_classes() -> np.ndarray:
    """Class of each UTF-16 unit: white space, a-z, capitals, digits, four kinds of signs, and 14 classes
    that all other letters are dealt to."""
    table = np.zeros(65536, dtype=np.int32)
    for code in range(65536):
        char = chr(code)
        kind = unicodedata.category(char)[0]
        if "a" <= char <= "z":
            table[code] = 1 + code - ord("a")
        elif char.isspace():
            table[code] = 0
        elif char.isupper():
            table[code] = 27
        elif kind == "N":
            table[code] = 28
        elif char in ".,":
            table[code] = 29 + ".,".index(char)
        elif kind == "P" and char not in "#*%&":
            table[code] = 31
        elif kind in "LM" or 0xD800 <= code < 0xE000:
            table[code] = 34 + code % 14
        else:
            table[code] = 32 if kind == "S" or char in "#*%&" else 33
    return table


def encode(text: str | None, table: np.ndarray) -> np.ndarray:
    """Number of the n-gram ending at each letter of the text, which starts after white space."""
    units = np.frombuffer((text or "").encode("utf-16-le", "surrogatepass"), dtype="<u2")
    letters = np.concatenate([np.zeros(ORDER - 1, dtype=np.int32), table[units]])
    grams = letters[:len(units)]
    for k in range(1, ORDER):
        grams = grams * CLASSES + letters[k:len(units) + k]
    return grams


def count_grams(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences ``c`` of each n-gram ``g`` in all texts."""
    def run(batches):
        table = letter_classes()
        total = np.zeros(CLASSES ** ORDER, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                grams = encode(text.as_py(), table)
                if len(grams) < 100_000:
                    np.add.at(total, grams, 1)
                else:
                    total += np.bincount(grams, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["g", "c"])

    parts = texts.select(text_col).mapInArrow(run, "g long, c long")
    return parts.groupBy("g").agg(F.sum("c").alias("c"))


def discounts(counts: DataFrame) -> list[float]:
    """Discounts of n-grams seen once, twice and more often, from the counts of counts 1 to 4."""
    n = {r["c"]: r["n"] for r in counts.where("c <= 4").groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = [n.get(k, 0) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    return [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.0), k + 1.0) if n[k] else 0.5 for k in range(3)]


def fit(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of each n-gram's last letter after the others, for every n-gram there can be.

    Without any text, all letters are equally likely.
    """
    counts = saved(count_grams(texts, text_col), "grams")
    orders = [counts]
    for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the letters they follow, not occurrences
        orders.append(saved(orders[-1].groupBy((F.col("g") % CLASSES ** n).alias("g")).agg(F.count(F.lit(1)).alias("c")), "grams"))
    p = np.full(1, 1.0 / CLASSES)
    for n, table in enumerate(reversed(orders), start=1):
        d = discounts(table)
        off = F.when(F.col("c") == 1, d[0]).when(F.col("c") == 2, d[1]).otherwise(d[2])
        context = F.floor(F.col("g") / CLASSES).alias("h")
        contexts = table.groupBy(context).agg(F.sum("c").alias("total"), F.sum(off).alias("off"))
        terms = table.select("g", context, (F.col("c") - off).alias("kept")).join(contexts, "h").select(
            "g", "h", (F.col("kept") / F.col("total")).alias("share"), (F.col("off") / F.col("total")).alias("backoff")).toPandas()
        backoff = np.ones(CLASSES ** (n - 1))
        backoff[terms["h"].to_numpy(dtype=np.int64)] = terms["backoff"]
        lower = np.tile(p, CLASSES ** n // len(p))  # probability of the same n-gram without its first letter
        p = lower * np.repeat(backoff, CLASSES)
        p[terms["g"].to_numpy(dtype=np.int64)] += terms["share"]
    return np.log(p).astype(np.float32)


def score_texts(docs: DataFrame, log_p: np.ndarray, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with ``n_letters`` and ``log_p``, the sum over the document's letters."""
    model = docs.sparkSession.sparkContext.broadcast(log_p)

    def start():
        table, values = letter_classes(), model.value
        return lambda texts: ((len(g), float(values[g].sum(dtype=np.float64))) for g in (encode(t, table) for t in texts))

    return map_texts(docs, keep, text_col, start, [T.StructField("n_letters", T.LongType()), T.StructField("log_p", T.DoubleType())])


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = 0.99, slack: float = 1.1,
                  distrusted_ids: DataFrame | None = None, max_distrust: float = 0.9) -> DataFrame:
    """Per document: doc_id, n_letters, perplexity and its language's limit, the same by words, the highest
    ``distrust`` of its words and word pairs, ``kept``, and the text's hash.

    ``trusted_ids`` has the doc_id of known good documents, ``distrusted_ids`` that of known bad ones.  Four
    fifths of them teach the models.  A limit is ``slack`` times, for each letter a word has on average in the limit
    by words, the perplexity that the share ``quantile`` of the other trusted documents, which the models have not seen, stays below in each language; languages without any
    take the limit of all.  NULL languages are one language.  A document is kept when it stays within both limits
    and has no n-gram whose share of distrusted documents reaches ``max_distrust``.  Empty and NULL texts have the
    average perplexity and are kept, as is everything when nothing is labelled.
    """
    known = trusted_ids.select(F.col("doc_id").alias("known_id"), F.lit(1).alias("known"))
    if distrusted_ids is not None:
        known = known.unionAll(distrusted_ids.select("doc_id", F.lit(2)))
    known = small_side(saved(known.where("known_id IS NOT NULL").groupBy("known_id").agg(F.max("known").alias("known")), "trusted"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).join(
        known, F.col("doc_id") == F.col("known_id"), "left").select(
        "doc_id", "text", "lang", F.xxhash64("text").alias("text_hash"), F.coalesce("known", F.lit(0)).alias("trust"))
    unseen = F.pmod("text_hash", F.lit(5)) == 0
    taught = rows.where((F.col("trust") == 1) & ~unseen)
    scored = saved(score_texts(rows, fit(taught), ["doc_id", "lang", "text_hash", "trust"]), "perplexity")
    n_letters = scored.agg(F.sum("n_letters")).first()[0] or 0
    by_words = saved(score_words(rows.withColumn("trust", F.when(unseen, 0).otherwise(F.col("trust"))),
                                 *gram_weights(taught), n_letters), "word-perplexity")
    scored = scored.join(by_words, "text_hash", "left")
    good = saved(scored.where((F.col("trust") == 1) & unseen), "unseen-trusted")
    bounds = []
    for name, limit, n, log_p, prior in (("perplexity", "limit", "n_letters", "log_p", PRIOR_LETTERS),
                                         ("word_perplexity", "word_limit", "n_words", "word_log_p", PRIOR_WORDS)):
        whole = good.agg((F.sum(log_p) / F.sum(n)).alias("mean"), (F.sum("n_letters") / F.sum(n)).alias("letters")).first()
        perplexity = F.exp(-(F.col(log_p) + prior * (whole["mean"] or 0.0)) / (F.col(n) + prior))
        scored, good = scored.withColumn(name, perplexity), good.withColumn(name, perplexity)
        bounds.append((slack ** (whole["letters"] or 1.0) * F.percentile_approx(name, F.lit(quantile), F.lit(10_000))).alias(limit))
    overall = good.agg(*bounds).first()
    limits = saved(good.groupBy("lang").agg(*bounds), "limits")
    limit, word_limit = (F.coalesce(c, F.lit(overall[c] if overall[c] is not None else float("inf"))) for c in ("limit", "word_limit"))
    kept = (F.col("perplexity") <= limit) & (F.col("word_perplexity") <= word_limit) & (F.col("distrust") < max_distrust)
    return scored.alias("d").join(limits.alias("l"), F.expr("d.lang <=> l.lang"), "left").select(
        "doc_id", "n_letters", "perplexity", limit.alias("limit"), "word_perplexity", word_limit.alias("word_limit"),
        "distrust", kept.alias("kept"), "text_hash")


def keep_good(docs: DataFrame, trusted_ids: DataFrame, **options) -> DataFrame:
    """``docs`` (with doc_id, text and lang) without those that the model rejects."""
    rejected = saved(judge_quality(docs, trusted_ids, **options).where("NOT kept").select(
        F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_text")), "rejected")
    same = F.expr("doc_id <=> rejected_id") & (F.xxhash64(docs["text"]) == F.col("rejected_text"))
    return docs.join(small_side(rejected), same, "left_anti")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def distrusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as bad or toxic."""
    return labels.where("quality = 0 OR toxic = 1").select("doc_id")


def run_kneser_ney(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by models of the labelled ones."""
    labels = read_table(spark, tables_dir, "labels")
    return judge_quality(read_table(spark, tables_dir, "documents"), trusted_documents(labels),
                         distrusted_ids=distrusted_documents(labels)).drop("text_hash")
