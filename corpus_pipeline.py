"""From raw documents to training tokens.

Each stage takes (spark, docs, folder of tables) and returns the documents that it keeps; the last one
writes them as tokens and lists what it wrote.  ``run`` applies the stages in turn and stores the result of
each, so a stage that fails can start again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalcast.llm import decontaminate, kneser_ney, near_duplicates, source_mix, token_store
from petalcast.llm.common import saved
from petalcast.session import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike those labelled as good, or use words of those labelled as bad."""
    labels = read_table(spark, sf_dir, "labels")
    return kneser_ney.keep_good(docs, kneser_ney.trusted_documents(labels), distrusted_ids=kneser_ney.distrusted_documents(labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return decontaminate.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return source_mix.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token ids and return the place of each."""
    return token_store.stored_tokens(docs)


STAGES = [
    ("quality", quality),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminated),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
