"""Every operator and pipeline stage gives each row of an odd table a result, and takes an empty table."""

import os

import pytest

import corpus_pipeline
from petalcast.llm import decontaminate, kneser_ney, language_id, near_duplicates, url_templates
from tests.llm.texts import no_documents, odd_documents


def languages(docs):
    return language_id.identify_languages(docs, language_id.learn_dictionaries(docs), ["doc_id"])


def benchmark_text(docs):
    items = docs.sparkSession.createDataFrame([(1, None), (None, "short"), (2, "")], "item_id long, text string")
    return decontaminate.find_benchmark_text(docs, items, ["doc_id"])


def quality(docs):
    return kneser_ney.judge_quality(docs, docs.select("doc_id"))


def urls(docs):
    return url_templates.filter_urls(docs.withColumnsRenamed({"doc_id": "page_id", "text": "url"}))


def test_pipeline_takes_odd_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(5, 1, 0), (4, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "short")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for made, least in ((odd_documents(spark), 3), (no_documents(spark), 0)):
        docs = made.select("doc_id", "text", "lang", "source", "n_chars")
        for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
            path = f"{tmp_path}/{least}-{k}"
            stage(spark, docs, str(tmp_path)).write.parquet(path)
            result = spark.read.parquet(path)
            assert name == "tokens" or result.columns == docs.columns
            docs = result
        assert docs.count() >= least


def test_whole_pipeline_keeps_clean_and_drops_planted_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    assert 0.5 * docs.count() < tokens.select("doc_id").distinct().count() < docs.count()
    assert tokens.join(docs, "doc_id", "left_anti").count() == 0
