"""Auction API pages -> landed auction records.

A fetch run (``run_id``) requests one ``base_date`` for every category, paging each category from
page 1 until a page holds fewer items than the requested page size.  A run is *complete* when every
category 1-4 has such a full sequence of good pages and no item carries a key its run's first item
lacks.  Each day publishes its complete run with the latest fetch time (ties: larger run id).

Everything here is aggregation over pages and runs; items are exploded only for published pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.functions.bodies import whole_json
from petalcast.functions.dates import iso_date
from petalcast.functions.numbers import json_long

CATEGORIES = (1, 2, 3, 4)  # cut flowers, foliage, orchids, native orchids

ITEM_TEXT_FIELDS = ("pumName", "goodName", "lvNm")
ITEM_LONG_FIELDS = ("maxAmt", "minAmt", "avgAmt", "totAmt", "totQty")

LOT_COLUMNS = (
    "saleDate", "flowerGubn", "pumName", "goodName", "lvNm",
    "maxAmt", "minAmt", "avgAmt", "totAmt", "totQty",
)

PUBLISHED_COLUMNS = ("base_date", "run_id", "flower_gubn", "current_page", "item_pos") + LOT_COLUMNS

_INTS, _DATES, _TEXTS = ("flower_gubn", "current_page", "item_pos", "flowerGubn"), ("base_date", "saleDate"), ITEM_TEXT_FIELDS
PUBLISHED_SCHEMA = T.StructType([T.StructField(c, (
    T.IntegerType() if c in _INTS else T.DateType() if c in _DATES else T.StringType() if c in _TEXTS else T.LongType()))
    for c in PUBLISHED_COLUMNS])

PAGE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("base_date", T.StringType()), T.StructField("flower_gubn", T.IntegerType()),
    T.StructField("current_page", T.IntegerType()), T.StructField("count_per_page", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PAGE_BODY_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("items", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ])),
])

PAGE_COLUMNS = (
    "response_id", "run_id", "base_date", "flower_gubn", "current_page",
    "count_per_page", "status_code", "fetched_at",
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per response with ``items`` (array of key->text maps) and ``ok``.

    ``ok`` is true for a status-200 reply whose body parses with a ``response.items`` array.  Items
    stay maps so that missing keys, JSON nulls and extra keys remain visible.
    """
    parsed = pages.select(*PAGE_COLUMNS, whole_json("body", PAGE_BODY_SCHEMA)["response"]["items"].alias("_items"))
    ok = (F.col("status_code") == 200) & F.col("_items").isNotNull()
    return parsed.select(*PAGE_COLUMNS, F.when(ok, F.col("_items")).alias("items"), F.coalesce(ok, F.lit(False)).alias("ok"))


def _page_keys(items: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(items, lambda m: F.map_keys(m))))


def run_status(parsed: DataFrame) -> DataFrame:
    """Per run: completeness, latest fetch time, item count, first-item keys and extra keys.

    Two small aggregations (pages -> (run, category) -> run); no items are exploded.
    """
    page = parsed.select(
        "run_id", "base_date", "flower_gubn", "current_page", "count_per_page", "fetched_at", "ok",
        F.coalesce(F.size("items"), F.lit(-1)).alias("n_items"),
        F.when(F.col("ok") & (F.size("items") > 0), F.map_keys(F.col("items")[0])).alias("first_keys"),
        F.when(F.col("ok"), _page_keys(F.col("items"))).alias("page_keys"),
    )

    last_page = F.max("current_page")
    per_cat = page.groupBy("run_id", "flower_gubn").agg(
        F.first("base_date").alias("base_date"),
        F.count(F.lit(1)).alias("n_pages"),
        F.countDistinct("current_page").alias("n_distinct"),
        F.min("current_page").alias("first_page"),
        last_page.alias("last_page"),
        F.bool_and("ok").alias("all_ok"),
        # the last page is the only short one; every earlier page is exactly full
        F.max_by(F.col("n_items") < F.col("count_per_page"), F.col("current_page")).alias("last_short"),
        F.sum(F.when(F.col("n_items") != F.col("count_per_page"), 1).otherwise(0)).alias("n_not_full"),
        F.max("fetched_at").alias("max_fetched_at"),
        F.sum(F.greatest(F.col("n_items"), F.lit(0))).alias("items"),
        F.min_by(F.col("first_keys"), F.when(F.col("first_keys").isNotNull(), F.col("current_page"))).alias("cat_first_keys"),
        F.min(F.when(F.col("first_keys").isNotNull(), F.col("current_page"))).alias("cat_first_page"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("page_keys", F.array().cast("array<string>"))))).alias("cat_keys"),
    )
    cat_ok = (
        F.col("all_ok")
        & (F.col("first_page") == 1)
        & (F.col("n_distinct") == F.col("last_page"))
        & (F.col("n_pages") == F.col("last_page"))
        & F.col("last_short")
        & (F.col("n_not_full") == 1)
    )
    per_run = per_cat.groupBy("run_id").agg(
        F.first("base_date").alias("base_date"),
        F.max("max_fetched_at").alias("max_fetched_at"),
        F.sum("items").alias("items"),
        F.count_distinct(F.when(cat_ok & F.col("flower_gubn").isin(*CATEGORIES), F.col("flower_gubn"))).alias("good_categories"),
        F.min_by(F.col("cat_first_keys"),
                 F.when(F.col("cat_first_keys").isNotNull(), F.struct("flower_gubn", "cat_first_page"))).alias("first_keys"),
        F.array_distinct(F.flatten(F.collect_list("cat_keys"))).alias("all_keys"),
    )
    extra = F.array_sort(F.array_except("all_keys", F.coalesce("first_keys", F.array().cast("array<string>"))))
    return per_run.select(
        "run_id", "base_date", "max_fetched_at", "items", "first_keys",
        extra.alias("extra_keys"),
        ((F.col("good_categories") == len(CATEGORIES)) & (F.size(extra) == 0)).alias("complete"),
    )


def published_runs(status: DataFrame) -> DataFrame:
    """Per base_date, the complete run with the latest fetch time (ties: larger run id)."""
    complete = status.where("complete")
    return complete.groupBy("base_date").agg(
        F.max_by("run_id", F.struct("max_fetched_at", "run_id")).alias("run_id"),
        F.max_by("items", F.struct("max_fetched_at", "run_id")).alias("items"),
    )


def requested_pages(parsed: DataFrame) -> DataFrame:
    """The pages a fetch asks for: per category from page 1 up to its first failed or short page.

    ``parsed`` has one reply per request.  ``ended`` marks the short page that completes a category.
    """
    known = parsed.where(F.col("flower_gubn").isin(*CATEGORIES) & (F.col("current_page") >= 1))
    short = F.coalesce(F.size("items") < F.col("count_per_page"), F.lit(False))
    pages = Window.partitionBy("run_id", "flower_gubn").orderBy("current_page")
    stops = F.sum((~F.col("ok") | F.col("ended")).cast("int")).over(pages.rowsBetween(Window.unboundedPreceding, -1))
    placed = known.withColumn("ended", F.col("ok") & short).withColumns({"_stops": stops, "_place": F.row_number().over(pages)})
    return placed.where((F.coalesce("_stops", F.lit(0)) == 0) & (F.col("_place") == F.col("current_page"))).drop("_stops", "_place")


def successful_runs(requested: DataFrame) -> DataFrame:
    """(run_id, base_date) of runs that completed every category and whose items have no key that the
    run's first item lacks."""
    has_items = F.col("ok") & (F.size("items") > 0)
    pages = requested.select(
        "run_id", "base_date", "flower_gubn", "ended", F.when(has_items, F.struct("flower_gubn", "current_page")).alias("place"),
        F.when(has_items, F.map_keys(F.col("items")[0])).alias("first_keys"), F.when(has_items, _page_keys(F.col("items"))).alias("keys"))
    runs = pages.groupBy("run_id", "base_date").agg(
        F.count_distinct(F.when(F.col("ended"), F.col("flower_gubn"))).alias("categories"),
        F.min_by("first_keys", "place").alias("first_keys"), F.array_distinct(F.flatten(F.collect_set("keys"))).alias("keys"))
    extra = F.size(F.array_except("keys", F.coalesce("first_keys", F.array().cast("array<string>"))))
    return runs.where((F.col("categories") == len(CATEGORIES)) & (extra == 0)).select("run_id", "base_date")


def published_items(parsed: DataFrame, published: DataFrame) -> DataFrame:
    """Explode the items of the published runs into typed lot columns."""
    # ``items`` is NULL unless the page is ok; exploding it (rather than filtering on ``ok``) keeps
    # the JSON parse from being pushed into a filter and evaluated twice
    pages = parsed.join(published.select("run_id"), "run_id", "left_semi")
    exploded = pages.select(
        "base_date", "run_id", "flower_gubn", "current_page",
        F.posexplode_outer("items").alias("item_pos", "item"),
    ).where(F.col("item").isNotNull())
    item = F.col("item")
    return exploded.select(
        iso_date(F.col("base_date")).alias("base_date"),
        "run_id",
        F.col("flower_gubn").cast("int").alias("flower_gubn"),
        F.col("current_page").cast("int").alias("current_page"),
        F.col("item_pos").cast("int").alias("item_pos"),
        iso_date(item["saleDate"]).alias("saleDate"),
        json_long(item["flowerGubn"]).try_cast("int").alias("flowerGubn"),
        *[item[c].alias(c) for c in ITEM_TEXT_FIELDS],
        *[json_long(item[c]).alias(c) for c in ITEM_LONG_FIELDS],
    )


def landed_auction_items(pages: DataFrame) -> DataFrame:
    """All items of every day's published run (the rows the ingest job lands)."""
    parsed = parse_pages(pages)
    return published_items(parsed, published_runs(run_status(parsed)))


def day_status(pages: DataFrame) -> DataFrame:
    """Per base_date: runs, failed runs, the published run and whether the day is published, empty or
    failed.
    """
    status = run_status(parse_pages(pages))
    per_day = status.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(~F.col("complete"), 1).otherwise(0)).cast("bigint").alias("failed_runs"),
        F.max_by(F.when(F.col("complete"), F.col("run_id")),
                 F.when(F.col("complete"), F.struct("max_fetched_at", "run_id"))).alias("published_run_id"),
        F.max_by(F.when(F.col("complete"), F.col("items")),
                 F.when(F.col("complete"), F.struct("max_fetched_at", "run_id"))).alias("pub_items"),
    )
    items = F.coalesce(F.col("pub_items"), F.lit(0)).cast("bigint")
    return per_day.select(
        iso_date(F.col("base_date")).alias("base_date"),
        F.col("runs").cast("bigint"),
        "failed_runs",
        "published_run_id",
        items.alias("items"),
        F.when(items > 0, "published").when(F.col("published_run_id").isNotNull(), "empty").otherwise("failed").alias("status"),
    )
