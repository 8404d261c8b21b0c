"""Auction ingest jobs: landing published fetch runs, day status, revisions and feed drift."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.functions.dates import iso_date
from petalcast.operators.changes import replies_of_changed, reply_digests
from petalcast.operators.spine import date_spine
from petalcast.session import new_run_dir, read_table, spread, stored
from petalcast.sinks import store
from petalcast.sources import auction as A
from petalcast.plans.quality import lot_issues

log = logging.getLogger(__name__)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw auction responses of ``tables_dir``, spread for parsing."""
    return spread(read_table(spark, tables_dir, "auction_pages"))


def land_raw_pages(raw: DataFrame, root: str) -> DataFrame:
    """Store the raw replies once, by request day and run, and return all stored replies of their days.

    Earlier runs of a day stay, so the newest complete one wins in whatever order runs are ingested.
    Only the folders of the days just stored are read.
    """
    spark = raw.sparkSession
    # ``raw`` may be a live fetch: everything after this line reads the stored copy
    arrived = spark.read.schema(raw.schema).parquet(store.write_version(raw, f"{root}/arrived_auction_pages"))
    folder = f"{root}/raw_auction_pages"
    store.replace_partitions(arrived.withColumns({"_day": F.col("base_date"), "_run": F.col("run_id")}), folder, ["_day", "_run"])
    days = [r[0] for r in arrived.select("base_date").distinct().collect()]
    if not days:
        return arrived
    # Spark stores a NULL partition value under its default partition name
    paths = [f"{folder}/_day={'__HIVE_DEFAULT_PARTITION__' if day is None else day}" for day in days]
    return spark.read.option("basePath", folder).schema(raw.schema).parquet(*paths).select(*raw.columns)


def publish_days(items: DataFrame, root: str) -> None:
    """Replace exactly the day partitions that have published items; other days keep older data."""
    store.replace_partitions(items, f"{root}/landed_auction_items", ["base_date"])


def run_ingest_auction_pages(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Raw pages -> stored raw copy -> published runs -> one landed partition per published day.

    A day with zero published items or only failed runs writes nothing.  Rows landed per day are
    written beside the data as a small report table.
    """
    return ingest_auction_frame(pages(spark, tables_dir), store_dir or new_run_dir(spark, "auction"))


def ingest_auction_frame(raw_pages: DataFrame, root: str) -> DataFrame:
    """Ingest auction pages given as a DataFrame (recorded, or just fetched by
    ``sources.http.fetch_auction_pages``): store them once, parse from the stored copy, publish."""
    spark = raw_pages.sparkSession
    raw = land_raw_pages(raw_pages, root)
    parsed = A.parse_pages(spread(raw)).persist(StorageLevel.MEMORY_AND_DISK)  # read by two branches
    try:
        published = A.published_runs(A.run_status(parsed))
        publish_days(A.published_items(parsed, published), root)
    finally:
        parsed.unpersist()
    landed = landed_items(spark, root)
    report = landed.groupBy("base_date").agg(F.count(F.lit(1)).alias("rows_landed"))
    store.write_version(report, f"{root}/reports/landed_per_day")
    return landed


def landed_items(spark: SparkSession, root: str) -> DataFrame:
    """The landed auction items, one partition per published day; no rows before the first."""
    path = f"{root}/landed_auction_items"
    if not store.exists(spark, path):
        return spark.createDataFrame([], A.PUBLISHED_SCHEMA)
    return spark.read.schema(A.PUBLISHED_SCHEMA).parquet(path).select(*A.PUBLISHED_COLUMNS)


def auction_late_revisions(pages_df: DataFrame) -> DataFrame:
    """Days with at least two complete runs: first versus last complete run."""
    parsed = stored(A.parse_pages(pages_df), "parsed-pages")
    complete = A.run_status(parsed).where("complete")
    amounts = A.published_items(parsed, complete.select("run_id", "base_date")).groupBy("run_id").agg(
        F.sum("totAmt").alias("amt"))
    runs = complete.join(amounts, "run_id", "left").select("base_date", "run_id", "max_fetched_at", "items", "amt")
    order = F.struct("max_fetched_at", "run_id")
    g = runs.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("run_id", "max_fetched_at", "items", "amt"), order).alias("first"),
        F.max_by(F.struct("run_id", "max_fetched_at", "items", "amt"), order).alias("last"))
    hours = (F.unix_micros("last.max_fetched_at") - F.unix_micros("first.max_fetched_at")) / F.lit(3_600_000_000.0)
    return g.where("n >= 2").select(
        iso_date(F.col("base_date")).alias("base_date"),
        F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
        hours.alias("hours_late"),
        F.col("first.items").cast("bigint").alias("first_items"), F.col("last.items").cast("bigint").alias("last_items"),
        F.col("first.amt").alias("first_amt"), F.col("last.amt").alias("last_amt"))


def auction_record_keys(pages_df: DataFrame) -> DataFrame:
    """Key inventory over every item of good pages, complete runs or not."""
    parsed = A.parse_pages(pages_df)
    status = A.run_status(parsed).select("run_id", "first_keys")
    items = parsed.select("run_id", F.explode_outer("items").alias("item")).where(F.col("item").isNotNull())
    keys = items.select("run_id", F.explode(F.map_keys("item")).alias("key_name"))
    per_key = keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("items"), F.countDistinct("run_id").alias("runs"))
    runs_with_items = status.where(F.col("first_keys").isNotNull())
    n_runs = runs_with_items.count()  # one scalar reaches the driver
    in_first = runs_with_items.select(F.explode("first_keys").alias("key_name")).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("first_runs"))
    out = per_key.join(in_first, "key_name", "left")
    return out.select("key_name", "items", "runs",
                      ((F.coalesce("first_runs", F.lit(0)) == F.lit(n_runs)) & F.lit(n_runs > 0)).alias("in_first"))


def auction_schema_drift(pages_df: DataFrame) -> DataFrame:
    """Runs with items carrying keys their first item lacks."""
    parsed = stored(A.parse_pages(pages_df), "parsed-pages")
    status = A.run_status(parsed).where(F.size("extra_keys") > 0).select("run_id", "base_date", "first_keys", "extra_keys")
    items = parsed.select("run_id", F.explode_outer("items").alias("item")).where(F.col("item").isNotNull()).join(status.select("run_id", "extra_keys"), "run_id", "left_semi")
    affected = items.join(status.select("run_id", "first_keys"), "run_id").where(
        F.size(F.array_except(F.map_keys("item"), F.coalesce("first_keys", F.array().cast("array<string>")))) > 0
    ).groupBy("run_id").agg(F.count(F.lit(1)).alias("items_affected"))
    return status.join(affected, "run_id").select(
        "run_id", iso_date(F.col("base_date")).alias("base_date"), "extra_keys", "items_affected")


def refresh_store(lots: DataFrame, items: DataFrame) -> DataFrame:
    """The landed store with every day that has published items replaced by those items."""
    published = items.select(F.col("base_date").alias("saleDate"), *A.LOT_COLUMNS[1:])
    days = items.select(F.col("base_date").alias("_day")).distinct()
    kept = lots.join(days, lots["saleDate"] == days["_day"], "left_anti")
    return kept.select(*A.LOT_COLUMNS).unionByName(published.select(*A.LOT_COLUMNS))


def seed_sales_store(lots: DataFrame, root: str) -> str:
    """The sales store of ``root``, started from ``lots`` unless that was done before.

    A marker is written once all days are in place, so a seed that was interrupted starts over.
    """
    spark, sales_root, marker = lots.sparkSession, f"{root}/sales_store", f"{root}/sales_store_seeded"
    if not store.exists(spark, marker):
        seed = lots.select(*A.LOT_COLUMNS).withColumn("_part", F.coalesce(F.col("saleDate").cast("string"), F.lit("none")))
        store.replace_partitions(seed, sales_root, ["_part"])
        store.write_marker(spark, marker, "seeded")
    return sales_root


def validate_published(published: DataFrame, max_issue_share: float) -> None:
    """Log the problems of ``published`` (with ``issues``) by kind; fail on a record without a day, or when
    more than ``max_issue_share`` of the records have any problem."""
    total = published.count()
    found = {r["issue"]: r["count"] for r in published.select(F.explode("issues").alias("issue")).groupBy("issue").count().collect()}
    log.info("sales store: %d published records, problems %s", total, found)
    with_issues = published.where(F.size("issues") > 0).count()
    if found.get("no_date") or with_issues > max_issue_share * total:
        raise ValueError(f"published records fail validation, the store is left unchanged: {with_issues} of {total}, {found}")


def run_auction_store_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                              max_issue_share: float = 0.2) -> DataFrame:
    """Upsert published days into the sales store, overwriting only the touched day partitions.

    The published items are written and validated first, then only their day partitions are
    replaced; re-running replaces the same partitions with the same rows.  Only days with replies that
    the last finished refresh of this store did not see are parsed.
    """
    root = store_dir or new_run_dir(spark, "auction")
    sales_root = seed_sales_store(read_table(spark, tables_dir, "auction_lots"), root)
    replies = read_table(spark, tables_dir, "auction_pages")
    days = stored(reply_digests(replies, "base_date", A.PAGE_COLUMNS), "reply-days")
    fresh = replies_of_changed(replies, days, store.read_latest(spark, f"{root}/refreshed_days", days.schema), "base_date")
    parsed = stored(A.parse_pages(spread(fresh)), "parsed-pages")
    items = A.published_items(parsed, A.published_runs(A.run_status(parsed)))
    published = items.select(F.col("base_date").alias("saleDate"), *A.LOT_COLUMNS[1:]).select(*A.LOT_COLUMNS)
    staged = spark.read.parquet(store.write_version(published.withColumn("issues", lot_issues()), f"{root}/staged_publish"))
    validate_published(staged, max_issue_share)
    store.replace_partitions(staged.drop("issues").withColumn("_part", F.col("saleDate").cast("string")), sales_root, ["_part"])
    store.write_version(days, f"{root}/refreshed_days")  # last, so that a refresh that failed is done again
    return spark.read.parquet(sales_root).select(*A.LOT_COLUMNS)


def run_auction_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale day: runs, failed runs, the published run and its item count, and whether the day is
    published, empty or failed (the days a restart must fetch again).
    """
    return A.day_status(pages(spark, tables_dir))


def auction_day_audit(lots: DataFrame, status: DataFrame, holidays: DataFrame, first_day: str = "2022-01-01") -> DataFrame:
    """Per calendar day since fetching began: landed records, fetch status and what to make of them.

    ``unlanded``, ``failed`` and ``missing`` days need another run; the others are in order.
    """
    landed = lots.where("saleDate IS NOT NULL").groupBy(F.col("saleDate").alias("date")).agg(F.count(F.lit(1)).alias("lots"))
    fetched = status.select(F.col("base_date").alias("date"), F.col("status").alias("fetch_status"))
    last = landed.select("date").union(fetched.select("date")).agg(F.max("date")).first()[0]
    days = date_spine(lots.sparkSession, first_day, last or "1970-01-01")
    off = holidays.select("date", F.lit(True).alias("holiday")).distinct()
    known = days.join(landed, "date", "left").join(fetched, "date", "left").join(off, "date", "left").select(
        "date", F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"), "fetch_status",
        ((F.dayofweek("date") == 1) | F.coalesce("holiday", F.lit(False))).alias("closed"))
    verdict = (F.when(F.col("lots") > 0, "landed").when(F.col("fetch_status") == "published", "unlanded")
               .when(F.col("fetch_status") == "empty", "no_auction").when(F.col("fetch_status") == "failed", "failed")
               .when(F.col("closed"), "closed").otherwise("missing"))
    return known.withColumn("verdict", verdict)


def run_auction_day_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell missing fetches from days without auctions."""
    return auction_day_audit(read_table(spark, tables_dir, "auction_lots"), A.day_status(pages(spark, tables_dir)),
                             read_table(spark, tables_dir, "public_holidays"))


def run_auction_late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days fetched completely more than once: first versus last complete run, hours between them, and
    their item counts and revenue.
    """
    return auction_late_revisions(pages(spark, tables_dir))


def run_auction_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of item keys across every good page (complete runs or not): items and runs carrying
    each key, and whether it is in every run's first item.
    """
    return auction_record_keys(pages(spark, tables_dir))


def run_auction_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that fail because later items carry keys their first item lacks, with those keys and the
    number of items affected.
    """
    return auction_schema_drift(pages(spark, tables_dir))


def late_revision_impact(pages_df: DataFrame) -> DataFrame:
    """Per day with a late complete re-fetch and per item: revenue and quantity in the first and
    the last complete run, and the revenue change, to see how long marts should stay open."""
    parsed = stored(A.parse_pages(pages_df), "parsed-pages")
    complete = A.run_status(parsed).where("complete")
    order = F.struct("max_fetched_at", "run_id")
    ends = complete.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("run_id", order).alias("first_run"), F.max_by("run_id", order).alias("last_run"),
    ).where("n >= 2")
    runs = ends.select("base_date", F.col("first_run").alias("run_id"), F.lit("first").alias("side")).unionByName(
        ends.select("base_date", F.col("last_run").alias("run_id"), F.lit("last").alias("side")))
    items = A.published_items(parsed, runs.select("run_id")).groupBy("run_id", "pumName").agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    per_side = items.join(runs, "run_id")
    first = per_side.where("side = 'first'").select("base_date", "pumName", F.col("amt").alias("first_amt"), F.col("qty").alias("first_qty"))
    last = per_side.where("side = 'last'").select("base_date", "pumName", F.col("amt").alias("last_amt"), F.col("qty").alias("last_qty"))
    j = first.join(last, ["base_date", "pumName"], "full")
    return j.select(iso_date(F.col("base_date")).alias("base_date"), F.col("pumName").alias("pum_name"), "first_amt", "last_amt",
                    "first_qty", "last_qty",
                    (F.coalesce("last_amt", F.lit(0)) - F.coalesce("first_amt", F.lit(0))).alias("amt_change"))


def run_late_revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with a late complete re-fetch and per item: revenue and quantity before and after the
    revision.
    """
    return late_revision_impact(pages(spark, tables_dir))
