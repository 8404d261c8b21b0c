"""Steps leave nothing on disk that later ones don't read."""

import os
import random

from petalcast.llm import word_model
from petalcast.llm.common import saved
from petalcast.session import checkpoint_dir
from tests.llm.texts import words


def folders(spark, name):
    return {f for f in os.listdir(checkpoint_dir(spark).removeprefix("file:")) if f.startswith(name)}


def test_a_stored_step_frees_its_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    dealt = saved(spark.range(10_000).repartition(7, "id"), "dealt")
    assert disk.getAllFiles().size() <= before
    assert dealt.count() == 10_000


def test_word_pairs_go_once_their_weights_are_stored(spark):
    texts = spark.createDataFrame([(words(random.Random(k), 30),) for k in range(20)], "text string")
    before = folders(spark, "word-pairs")
    weights, _ = word_model.gram_weights(texts)
    assert folders(spark, "word-pairs") == before and weights.count() > 30
