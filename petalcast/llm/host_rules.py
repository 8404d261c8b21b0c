"""Document quality rules with verdicts on whole hosts.

A document that breaks a rule by a hair on a host whose documents mostly break it is junk too.  The
rule failures are therefore counted per host, each host's failure rate is shrunk towards the rate of
all hosts by a beta prior fitted to the hosts themselves, and the host's verdict goes back to its
documents.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.llm.common import SPACE, WORD, saved
from petalcast.session import read_table

WINDOW = 8
RULES = ("too_short", "repetitive", "symbols", "repeated_lines")


def document_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per document: word, symbol, repeated-line and repeated-word counts.  NULL text has no words.

    ``n_repeat_words`` counts the words inside 8-word windows that occur at least twice in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    windows = split.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"))
    counts = ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    for width in (1, 2, 4):  # hashes of 2, 4 and then 8 words from those of half as many
        windows = windows.select(*counts, F.transform(
            "windows", lambda w, i: F.xxhash64(w, F.get("windows", i + width))).alias("windows"))
    windows = windows.select(*counts, F.when(
        F.col("n_words") > WINDOW, F.slice("windows", 1, (F.col("n_words") - WINDOW + 1).cast("int"))).alias("windows"))
    # only texts that repeat a window need the sort that finds where
    ordered = windows.select(*counts, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))).alias("ordered"))
    repeated = F.filter("ordered", lambda x, k: F.coalesce(x["w"] == F.get("ordered", k - 1)["w"], F.lit(False))
                        | F.coalesce(x["w"] == F.get("ordered", k + 1)["w"], F.lit(False)))
    places = ordered.select(*counts, F.array_sort(F.transform(repeated, lambda x: x["i"])).alias("places"))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"].cast("long"))
    return places.select(*counts, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def rule_failures(facts: DataFrame) -> DataFrame:
    """``facts`` with one boolean column per rule."""
    return facts.withColumns({
        "too_short": F.col("n_words") < 20,
        "repetitive": 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    })


def host_verdicts(failures: DataFrame, rules: tuple[str, ...] = RULES, max_rate: float = 0.5) -> DataFrame:
    """Per host: documents, each rule's shrunk failure rate, and whether any exceeds ``max_rate``.

    The beta prior of a rule has the mean of all documents and, by the method of moments, the spread
    that host rates show beyond sampling noise.  Hosts that don't differ get a prior so strong that all
    share one rate.  Documents without a host form no host.
    """
    hosts = failures.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
    hosts = saved(hosts, "hosts")
    moments = hosts.agg(*[F.struct(
        (F.sum(r) / F.sum("n_docs")).alias("mean"), F.avg(F.col(r) / F.col("n_docs")).alias("m1"),
        F.avg((F.col(r) / F.col("n_docs")) ** 2).alias("m2"), F.avg(1 / F.col("n_docs")).alias("noise")).alias(r)
        for r in rules]).first()
    rates = {}
    for r in rules:
        m = moments[r]
        mean = m["mean"] or 0.0
        within = mean * (1 - mean)
        between = (m["m2"] or 0.0) - 2 * mean * (m["m1"] or 0.0) + mean * mean - within * (m["noise"] or 0.0)
        strength = min(1e6, max(1.0, within / between - 1)) if between > 0 else 1e6
        rates[f"{r}_rate"] = (F.col(r) + strength * mean) / (F.col("n_docs") + strength)
    judged = hosts.select("host", "n_docs", *[c.alias(n) for n, c in rates.items()])
    return judged.withColumn("host_failed", F.greatest(*[F.col(n) for n in rates], F.lit(0.0)) > max_rate)


def apply_host_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_rate: float = 0.5) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    A document fails by itself when it has fewer than 20 words or repeated windows hold over 30% of its
    words; otherwise its host decides.  Documents without a host stand by themselves, and an empty table
    gives an empty result.
    """
    failures = rule_failures(saved(document_facts(docs, id_col, text_col, host_col), "facts"))
    verdicts = saved(host_verdicts(failures, max_rate=max_rate).select("host", "host_failed"), "host-verdicts")
    failed = F.col("too_short") | F.col("repetitive")
    return failures.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        "host", F.coalesce("host_failed", F.lit(False)).alias("host_failed"))


def run_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its own text and its source's record."""
    return apply_host_rules(read_table(spark, tables_dir, "documents"))
