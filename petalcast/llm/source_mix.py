"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Its documents all get the whole copies that the target
allows; one more copy goes to a sample drawn by Pareto order sampling: documents are ranked by random
odds divided by their inclusion odds, and the lowest ranks are taken until the target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalcast.llm.common import WORD, saved
from petalcast.session import read_table

#: Slices of a source's ranking; the exact cut is looked for in one of them, so no task sorts a source.
SLICES = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_copies: int = 2) -> DataFrame:
    """``sources`` (source, source_size and others) with the ``target`` of each.

    Sources in code-point order, NULL last, take the ``weights`` in turn.  Together they get ``share``
    times all words, in proportion to weight; what would exceed ``max_copies`` times a source's words is
    shared out again.  That equals one water level: each target is the smaller of the source's limit and
    its weight times the level.  The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limited = sources.withColumns({"weight": weight, "limit": F.col("source_size") * float(max_copies)})
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * share
    levels = limited.withColumn("level", (total - before) / rest)
    levels = levels.withColumn("level", F.greatest(F.max("level").over(everything), F.lit(0.0)))
    return levels.select(*sources.columns, F.least(F.col("limit"), F.col("weight") * F.col("level")).alias("target"))


def sampling_rank(id_col: Column, size: Column, mean_size: Column, seed: int) -> Column:
    """Random odds over inclusion odds.  The same for each run, as it derives from the id and the seed.

    Documents longer than their source's mean have up to twice the odds, shorter ones down to half.  The
    odds common to a source are left out, as they don't change the order within it.
    """
    steps = 2.0 ** 52
    u = (F.pmod(F.xxhash64(F.lit(seed), id_col, size), F.lit(2 ** 52)) + 0.5) / steps
    favour = F.least(F.lit(2.0), F.greatest(F.lit(0.5), size / F.greatest(mean_size, F.lit(1e-9))))
    return u / (1 - u) / favour


def source_cuts(sized: DataFrame, weights=(3, 1, 2), share: float = 1.5, max_copies: int = 2, seed: int = 17) -> DataFrame:
    """Per source: its size, target, whole copies, and the highest rank that gets one copy more.

    ``sized`` has doc_id, source and size.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    sources = saved(sources, "sources")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    targets = source_targets(sources, weights, share, max_copies).withColumn("whole", whole)
    targets = saved(targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    rank = sampling_rank(F.col("doc_id"), F.col("size"), F.col("mean_size"), seed)
    ranked = sized.where("size > 0").alias("d").join(targets.where("rest >= 0.5").alias("t"), F.expr("d.source <=> t.source")).select(
        "d.source", "size", "rest", rank.alias("rank"))
    ranked = ranked.withColumn("slice", F.floor(SLICES * F.col("rank") / (1 + F.col("rank"))))
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    placed = ranked.alias("r").join(slices.alias("s"), F.expr("r.source <=> s.source AND r.slice = s.slice")).where(
        "before <= rest").select("r.source", "r.slice", "size", "rest", "rank", "before")
    within = Window.partitionBy("source", "slice").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(within)
    cuts = placed.withColumn("reached", reached).where(F.col("reached") - F.col("size") / 2 <= F.col("rest")).groupBy(
        "source").agg(F.max("rank").alias("cut"))
    return targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left").select(
        "t.source", "source_size", "mean_size", "target", "whole", "cut")


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """``docs`` as columns of a struct ``doc`` beside size, source_size, target and ``copies``.

    Size is the number of words; documents without words get the whole copies only.  Options are those of
    ``source_cuts``.  NULL sources form one source.  Rows that repeat an id are ranked alike.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    return _copies(docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("doc_id"),
                               F.col(source_col).alias("source"), size.alias("size")), sized, **options)


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it: not at all, once, or several times."""
    mixed = with_copies(docs, **options).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).select("doc.*")


def _copies(rows: DataFrame, sized: DataFrame, seed: int = 17, **options) -> DataFrame:
    cuts = saved(source_cuts(sized, seed=seed, **options), "cuts")
    rank = sampling_rank(F.col("doc_id"), F.col("size"), F.col("mean_size"), seed)
    extra = F.coalesce((F.col("size") > 0) & (rank <= F.col("cut")), F.lit(False)).cast("long")
    return rows.alias("d").join(cuts.alias("c"), F.expr("d.source <=> c.source")).select(
        *[F.col(f"d.{c}") for c in rows.columns], "source_size", "target", (F.col("whole") + extra).alias("copies"))


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """Per document: id, size, source_size, target and ``taken``, the words the mix takes from it."""
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    return _copies(sized, sized, **options).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source at 1.5 times their words."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))
