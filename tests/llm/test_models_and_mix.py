"""Held-out accuracy of the learned operators, targets of the mix, and URL verdicts."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from petalcast.llm import kneser_ney, language_id, source_mix, url_templates


def table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_languages_of_held_out_documents(spark):
    docs = table(spark, "documents")
    learned = language_id.learn_dictionaries(docs.where("doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.where("doc_id % 2 = 1"), learned, ["lang"])
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    assert found.where("score < 0 OR score > 1").count() == 0


def test_copies_of_a_text_teach_a_language_once(spark):
    texts = [(lang, f"{word} {lang}") for lang in ("aa", "bb", "cc", "dd") for word in ("one", "two", "three", "four", "five")]
    docs = spark.createDataFrame(texts * 100, "lang string, text string")
    learned = language_id.learn_dictionaries(docs, passages=10)
    assert {lang: sorted(data.decode().split()) for lang, data in learned.items()} == {
        lang: sorted(["one", "two", "three", "four", "five"] + [lang] * 5) for lang in ("aa", "bb", "cc", "dd")}


def test_quality_of_held_out_documents(spark):
    docs, labels = table(spark, "documents"), table(spark, "labels")
    trusted = kneser_ney.trusted_documents(labels.where("doc_id % 2 = 0"))
    judged = kneser_ney.judge_quality(docs, trusted).join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.2


def test_probabilities_add_up_to_one(spark):
    log_p = kneser_ney.fit(table(spark, "documents").limit(50))
    assert np.allclose(np.exp(log_p.astype(float)).reshape(-1, kneser_ney.CLASSES).sum(axis=1), 1, atol=1e-5)


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, limit=2):
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes))}
    left, total, full = dict(sizes), share * sum(sizes.values()), {}
    while True:
        level = total / sum(weight[s] for s in left)
        over = [s for s in left if weight[s] * level > limit * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in left}
        for s in over:
            full[s] = limit * sizes[s]
            total -= full[s]
            del left[s]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(1, 40), "abcdefg"[min(6, int(rng.expovariate(0.6)))]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix_sizes(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    by_source = found.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    expected = plain_targets(by_source["size"].to_dict())
    assert all(abs(by_source.target[s] - t) < 1e-6 * t for s, t in expected.items())
    assert (abs(by_source.taken - by_source.target) <= 40).all() and (found.taken <= 2 * found["size"]).all()
    again = source_mix.mix_sizes(docs.repartition(7)).toPandas().set_index("doc_id").taken
    assert (again.sort_index() == found.set_index("doc_id").taken.sort_index()).all()
    repeated = source_mix.repeat_documents(docs)
    assert repeated.columns == docs.columns and repeated.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == found.taken.sum()


def test_url_rules_and_templates(spark):
    urls = {"http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "https://x.net": ("x.net", "", None, "allow"), "https://x.net/": ("x.net", "/", "net/", "block"),
            "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
            "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
            "no scheme": ("", "", None, "allow"), "x?://h/p://q": ("h", "/p://q", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.filter_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_templates_of_bad_pages_are_blocked(spark):
    rows = [(i, f"http://h.org/{section}/{word}", bad) for i, (section, word, bad) in enumerate(
        [("ads", f"offer{chr(97 + k)}", True if k < 9 else None) for k in range(20)] + [("news", f"item{chr(97 + k)}", False if k < 9 else None) for k in range(20)])]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = url_templates.filter_urls(pages, rules={"org/none/": "block"}, bad_col="bad").toPandas().set_index("page_id").verdict
    assert (found[:20] == "block").all() and (found[20:] == "allow").all()


def test_alike_branches_are_merged_at_every_depth(spark):
    rows = [(f"http://{host}/{section}/{part}/page", bad) for host, bad in (("bad.org", True), ("mixed.org", True), ("good.org", False))
            for section in "abc" for part in "xy"]
    rows += [("http://bad.org/d/x/page", None), ("http://good.org/d/x/page", None)]
    rows += [(f"http://mixed.org/fine/{part}/page", False) for part in "xyz" for _ in range(5)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, bad boolean")
    found = url_templates.filter_urls(pages, rules={"org/none/": "block"}, bad_col="bad").join(pages, "page_id")
    blocked = {r.url for r in found.where("verdict = 'block'").collect()}
    assert blocked == {u for u, bad in rows if bad or "bad.org" in u}


def test_pages_take_the_labels_of_their_documents(spark, tmp_path):
    pages = [(k, f"http://h.org/en/{k}.html?page=2") for k in range(12)] + [(12, "http://h.org/en/99999999999999999999"), (13, None)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(k, 0, 0) for k in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: r.verdict for r in url_templates.run_url_templates(spark, str(tmp_path)).collect()}
    assert len(found) == 14 and all(found[k] == "block" for k in range(12)) and found[13] == "allow"
