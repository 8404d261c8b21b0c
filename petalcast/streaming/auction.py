"""Auction pages landed continuously (and the running per-day totals built from them).

Each micro-batch stores its raw pages, recomputes the publish decision of every base_date it
touched from all pages of that day seen so far, lands the published run's items under
``landed/_day=<d>/_batch=<b>`` and then records the decision, which is what readers follow.  The landed view is the
items of each day's latest decision, so a later complete run replaces an earlier one however late
it arrives, and a day whose current run is empty shows no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.functions.numbers import ratio_of_nonzero
from petalcast.session import new_run_dir, spread
from petalcast.sinks import store
from petalcast.sources import auction as A
from petalcast.streaming import common as C

PAGE_SCHEMA = A.PAGE_SCHEMA


def publish_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """foreachBatch handler: store raw pages, re-decide touched days, land published items and record
    the decisions.
    """
    spark = batch.sparkSession
    C.write_batch_raw(batch, root, batch_id, "base_date")
    days = C.touched_keys(batch, "base_date")
    touched = spark.createDataFrame([(d,) for d in days], "base_date string")
    raw = C.read_raw(spark, root, PAGE_SCHEMA, "base_date", days)
    parsed = A.parse_pages(spread(raw))
    published = A.published_runs(A.run_status(parsed))
    items = A.published_items(parsed, published).cache()
    try:
        if items.limit(1).count():
            # each batch lands beside the rows shown so far; the decision written last switches to them
            landed = items.withColumns({"_day": F.col("base_date").cast("string"), "_batch": F.lit(batch_id).cast("bigint")})
            store.replace_partitions(landed, f"{root}/landed", ["_day", "_batch"])
        totals = items.groupBy(F.col("base_date").cast("string").alias("base_date"), "run_id").agg(
            F.count(F.lit(1)).alias("lots"), F.sum("totAmt").alias("tot_amt"), F.sum("totQty").alias("tot_qty"))
        decisions = (touched.join(published.select("base_date", "run_id"), "base_date", "left")
                     .join(totals, ["base_date", "run_id"], "left"))
        C.write_decisions(decisions, root, batch_id, ["base_date"])
    finally:
        items.unpersist()


def run_stream(spark: SparkSession, tables_dir: str, root: str, table: str = "auction_pages") -> None:
    """Process every auction page available in ``tables_dir``, checkpointed under ``root``."""
    stream = C.read_table_stream(spark, tables_dir, table, PAGE_SCHEMA)
    C.run_until_caught_up(stream, lambda df, bid: publish_batch(df, bid, root), f"{root}/checkpoint", table)


def landed_view(spark: SparkSession, root: str) -> DataFrame:
    """Items of every day's current published run."""
    if not store.exists(spark, f"{root}/landed") or not store.exists(spark, f"{root}/decisions"):
        return spark.createDataFrame([], A.PUBLISHED_SCHEMA)
    current = C.latest_decisions(spark, root, ["base_date"]).where(F.col("run_id").isNotNull() & (F.col("lots") > 0)).select(
        F.col("base_date").alias("_day"), F.col("batch_id").cast("bigint").alias("_batch"))
    schema = T.StructType([*A.PUBLISHED_SCHEMA.fields, T.StructField("_day", T.StringType()), T.StructField("_batch", T.LongType())])
    landed = spark.read.schema(schema).parquet(f"{root}/landed")
    return landed.join(current, ["_day", "_batch"], "left_semi").select(*A.PUBLISHED_COLUMNS)


def totals_view(spark: SparkSession, root: str) -> DataFrame:
    """Per day with a current run of at least one item: its totals and unit price."""
    current = C.latest_decisions(spark, root, ["base_date"]).where(F.col("run_id").isNotNull() & (F.col("lots") > 0))
    return current.select(
        F.to_date("base_date").alias("base_date"), "run_id", "lots", "tot_amt", "tot_qty",
        ratio_of_nonzero("tot_amt", "tot_qty").alias("unit_price"))


def run_auction_page_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the recorded auction pages of ``tables_dir`` and return the landed view."""
    root = store_dir or new_run_dir(spark, "auction-stream")
    run_stream(spark, tables_dir, root)
    return landed_view(spark, root)


def run_daily_sales_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the recorded auction pages and return the running per-day totals."""
    root = store_dir or new_run_dir(spark, "auction-stream")
    run_stream(spark, tables_dir, root)
    return totals_view(spark, root)
