"""Language identification by compression.

Text of a language compresses best beside other text of it.  Each language gets a zstandard dictionary
of raw sample passages; a document is encoded with every dictionary, and the smallest result names its
language.  When the runner-up is nearly as small, the answer is marked as unsure.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.llm.common import map_texts
from petalcast.session import read_table

UNKNOWN = "und"
#: Bytes encoded at once: short enough that the dictionary still matters at the end of a long text.
BLOCK = 32768


def letters_only(text: str) -> bytes:
    """Lower-case words of letters, as what tells languages apart; empty if the text has no letter."""
    return " ".join(re.findall(r"[^\W\d_]+", text.lower())).encode("utf-8", "ignore")


def learn_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       passages: int = 300, passage_chars: int = 300) -> dict[str, bytes]:
    """One dictionary per language, the most common language first, from at most ``passages`` random passages of ``passage_chars`` each.

    Rows with a NULL text or language are ignored, and copies of a text count once in each language.  The
    passages depend on the texts only, so a rerun learns the same.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    counts = {r["lang"]: r["count"] for r in labelled.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    if not counts:
        return {}
    # thin each language to a few times the passages needed before ranking what is left
    limit = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, 4 * passages / n))) for lang, n in counts.items()])
    thinned = labelled.where(F.pmod("draw", F.lit(1_000_003)) < limit * 1_000_003)
    start = (F.pmod("draw", F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1) + 1).cast("int")
    passage = F.substring(F.col("text"), start, F.lit(passage_chars))
    chosen = thinned.select("lang", "draw", passage.alias("passage")).distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))).where(F.col("place") <= passages)
    found: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        found.setdefault(row["lang"], []).append(letters_only(row["passage"]))
    return {lang: b" ".join(found[lang]) for lang in sorted(found, key=lambda x: (-counts[x], x))}


def classifier(dictionaries: dict[str, bytes], level: int = -1):
    """A function from a text to (language, margin over the runner-up relative to it)."""
    import zstandard

    encoders = []
    for lang, data in dictionaries.items():
        # zstandard takes no dictionary under 8 bytes
        dictionary = zstandard.ZstdCompressionDict(data.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        encoders.append((lang, zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False,
                                                       write_dict_id=False)))

    def classify(text: str | None) -> tuple[str, float]:
        data = letters_only(text or "")
        if not data or not encoders:
            return UNKNOWN, 0.0
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = sorted(((sum(len(encoder.compress(b)) for b in blocks), lang) for lang, encoder in encoders),
                       key=lambda x: x[0])
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0]

    return classify


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str], text_col: str = "text",
                       min_margin: float = 0.01) -> DataFrame:
    """Columns ``keep`` of each document with ``lang_pred``, ``score`` (0 to 1) and ``sure``.

    NULL texts and texts without a letter are ``und``.  Equal sizes go to the more common language.
    Margins under ``min_margin`` are not ``sure``.
    """
    def start():
        classify = classifier(dictionaries)
        return lambda texts: ((lang, score, score >= min_margin) for lang, score in map(classify, texts))

    return map_texts(docs, keep, text_col, start, [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("sure", T.BooleanType())])


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return identify_languages(docs, learn_dictionaries(docs.where("NOT held_out")), ["doc_id", "held_out"])
