"""URL filter: explicit rules first, then templates learned from each host's paths.

Pages made by one template share their quality.  The paths of a host form a tree of segments.  Numbers
and segments with many rare values become wildcards, sibling branches whose labelled pages look alike
pool their evidence at every depth, and a template whose smoothed share of bad pages is high is blocked as a whole.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalcast.llm.common import saved
from petalcast.session import read_table

#: Host and path prefix with its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain and starts the path, else NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits = (host == domain) | host.endswith(f".{domain}")
        found.append(F.when(fits & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def path_templates(shapes: DataFrame, min_children: int = 8, max_pages_per_child: float = 4.0) -> DataFrame:
    """Template of each (host, shape), where a shape is a path with digit runs replaced by ``#``.

    Below one parent, segments become ``*`` when there are at least ``min_children`` of them and they
    hold fewer than ``max_pages_per_child`` pages on average: such a segment names a page, not a section.
    """
    segments = F.split("shape", "/")
    steps = shapes.select("host", "shape", "n_pages", segments.alias("segments")).select(
        "host", "shape", "n_pages", "segments", F.posexplode("segments").alias("depth", "segment"))
    steps = steps.select("host", "shape", "n_pages", "depth", "segment", F.xxhash64(
        "depth", F.array_join(F.slice("segments", F.lit(1), F.col("depth")), "/")).alias("parent"))
    children = steps.groupBy("host", "parent", "segment").agg(F.sum("n_pages").alias("n"))
    variable = children.groupBy("host", "parent").agg(F.count(F.lit(1)).alias("children"), F.sum("n").alias("pages")).where(
        (F.col("children") >= min_children) & (F.col("pages") < max_pages_per_child * F.col("children")))
    named = steps.join(variable.select("host", "parent", F.lit("*").alias("wildcard")), ["host", "parent"], "left")
    path = F.array_sort(F.collect_list(F.struct("depth", F.coalesce("wildcard", "segment").alias("segment"))))
    return named.groupBy("host", "shape").agg(path.alias("path")).select(
        "host", "shape", F.transform("path", lambda x: x["segment"]).alias("template"))


def template_verdicts(pages: DataFrame, min_purity: float = 0.8, z: float = 1.96) -> DataFrame:
    """Blocked (host, shape) pairs.  ``pages`` has host, path and ``bad`` (NULL where unlabelled).

    At every depth of a host's tree, the branches below one parent fall into those whose share of bad pages is
    within ``z`` standard errors of their joint share, those above and those below it; each group is merged,
    without branches that differ from it in turn.  A template takes the evidence of the highest merged branches
    on its way up, as far as the first that differs from the joint share.  It is blocked when (bad + 1) / (labelled + 2)
    reaches ``min_purity``, so one with little evidence never is.
    """
    shape = F.regexp_replace("path", "[0-9]+", "#")
    shapes = saved(pages.groupBy("host", shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("n_pages"), F.count("bad").alias("labelled"),
        F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")), "path-shapes")
    known = shapes.join(path_templates(shapes), ["host", "shape"])
    # "/" ends a template, which tells a page from the branch below it
    known = known.withColumn("template", F.concat("template", F.array(F.lit("/"))))
    templates = known.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))

    def branch(depth: Column) -> Column:
        return F.xxhash64(depth, F.array_join(F.slice("template", F.lit(1), depth), "/"))

    steps = templates.withColumn("depth", F.explode(F.sequence(F.lit(2), F.size("template")))).withColumns(
        {"branch": branch(F.col("depth")), "parent": branch(F.col("depth") - 1)})
    branches = steps.groupBy("host", "parent", "branch").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))

    def apart(family: list[str]) -> Column:
        """-1, 0 or 1: the branch has a lower, a like or a higher share of bad pages than its family."""
        among = Window.partitionBy(*family)
        rate = F.sum("bad").over(among) / F.greatest(F.sum("labelled").over(among), F.lit(1))
        gap = F.col("bad") / F.greatest("labelled", F.lit(1)) - rate
        error = F.sqrt(rate * (1 - rate) / F.greatest("labelled", F.lit(1)))
        return F.when((F.col("labelled") == 0) | (F.abs(gap) <= z * error + 1e-9), 0).otherwise(F.signum(gap).cast("int"))

    branches = branches.withColumn("side", apart(["host", "parent"]))
    branches = branches.withColumn("place", apart(["host", "parent", "side"]))
    merged = Window.partitionBy("host", "parent", "side", "place")
    own = F.col("place") != 0
    labelled, bad = (F.when(own, F.col(c)).otherwise(F.sum(c).over(merged)) for c in ("labelled", "bad"))
    branches = branches.select("host", "parent", "branch", (F.col("side") == 0).alias("alike"), ((bad + 1) / (labelled + 2)).alias("purity"))
    way = Window.partitionBy("host", "template")
    differs = F.coalesce(F.max(F.when(~F.col("alike"), F.col("depth"))).over(way), F.lit(2))
    reached = steps.drop("labelled", "bad").join(branches, ["host", "parent", "branch"]).withColumn("reached", differs)
    blocked = reached.where((F.col("depth") == F.col("reached")) & (F.col("purity") >= min_purity)).select("host", "template")
    return known.join(blocked, ["host", "template"]).select("host", "shape")


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url",
                bad_col: str | None = None, min_purity: float = 0.8) -> DataFrame:
    """One row per page: id, host, path, the rule that decides (or NULL) and the verdict.

    Labels for the templates are the column ``bad_col`` where given and not NULL, else the rules' own
    verdicts.  NULL and malformed URLs have an empty host and path and are judged like any other.
    """
    host, path = url_parts(F.col(url_col))
    label = F.col(bad_col).cast("boolean") if bad_col else F.lit(None).cast("boolean")
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), label.alias("label"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    ruled = ruled.withColumn("by_rule", by_rule)
    blocked = saved(template_verdicts(
        ruled.select("host", "path", F.coalesce("label", F.col("by_rule") == "block").alias("bad")), min_purity), "blocked-shapes")
    ruled = ruled.withColumn("shape", F.regexp_replace("path", "[0-9]+", "#"))
    judged = ruled.join(blocked.withColumn("by_template", F.lit("block")), ["host", "shape"], "left")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("by_rule", "by_template", F.lit("allow")).alias("verdict"))


def label_pages(pages: DataFrame, labels: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``bad``: whether the document that a page shows is labelled bad or toxic, NULL if unlabelled.

    The number after the language in a page's path is the doc_id of its document.
    """
    number = F.regexp_extract(url_parts(F.col(url_col))[1], "^/[a-z]+/([0-9]+)", 1).try_cast("long")
    verdicts = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return pages.join(verdicts, number == F.col("labelled_id"), "left").drop("labelled_id")


def run_url_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every crawled page, learning from the labels of the documents they show."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(label_pages(pages, read_table(spark, tables_dir, "labels")), bad_col="bad")
