"""The daily fetch: ask the auction API for days, try failed days again, land those that succeed.

Replies come from a *source*, a function from the days wanted and the number of the attempt to reply rows.
``api_source`` asks the API; ``recorded_source`` replays stored replies.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.plans.auction import publish_days
from petalcast.session import new_run_dir, read_table, stored
from petalcast.sinks import store
from petalcast.sources import auction as A
from petalcast.sources.http import AUCTION_PAGE_SIZE, Transport, fetch_auction_pages

log = logging.getLogger(__name__)

Source = Callable[[DataFrame, int], DataFrame]

FETCHED_COLUMNS = ("base_date", "attempt", "flower_gubn", "current_page", "item_pos", *A.LOT_COLUMNS)


def api_source(transport: Transport, page_size: int = AUCTION_PAGE_SIZE) -> Source:
    """Replies of the API itself.  Run ids hold the time of the attempt and the day, so none is used twice."""
    def fetch(days: DataFrame, attempt: int) -> DataFrame:
        started = int(time.time()) + attempt
        run_id = F.lit(started * 100_000) + F.unix_date(F.to_date("base_date"))
        return fetch_auction_pages(days.select(run_id.alias("run_id"), "base_date"), transport, page_size)

    return fetch


def recorded_source(pages: DataFrame) -> Source:
    """Stored replies: a day's first run answers the first attempt, its next run the second."""
    order = Window.partitionBy("base_date").orderBy("run_id")
    runs = pages.select("base_date", "run_id").distinct().withColumn("attempt", F.row_number().over(order))

    def fetch(days: DataFrame, attempt: int) -> DataFrame:
        wanted = runs.where(F.col("attempt") == attempt).join(days, "base_date", "left_semi")
        return pages.join(wanted, ["base_date", "run_id"], "left_semi")

    return fetch


def one_reply_per_request(pages: DataFrame) -> DataFrame:
    """The first of several replies to the same request."""
    request = Window.partitionBy("run_id", "flower_gubn", "current_page").orderBy("response_id")
    return pages.withColumn("_reply", F.row_number().over(request)).where("_reply = 1").drop("_reply")


def fetch_auction_days(days: DataFrame, source: Source, root: str, attempts: int = 2) -> DataFrame:
    """Fetch ``days`` (base_date) and land them under ``root``; return the landed items.

    A failed day is tried again until ``attempts`` are used up, and then listed in the report
    ``failed_days``.  Days that fail or have no items keep the rows landed before.
    """
    spark = days.sparkSession
    waiting = stored(days.select("base_date").where("base_date IS NOT NULL").distinct(), "days-to-fetch")
    for attempt in range(1, attempts + 1):
        # the replies are stored before anything reads them, so no day is asked for twice in one attempt
        raw = store.write_version(source(waiting, attempt), f"{root}/fetched_auction_pages")
        replies = one_reply_per_request(spark.read.schema(A.PAGE_SCHEMA).parquet(raw))
        parsed = A.requested_pages(stored(A.parse_pages(replies), "parsed-pages"))
        good = stored(A.successful_runs(parsed), "successful-runs")
        publish_days(A.published_items(parsed, good).withColumn("attempt", F.lit(attempt)), root)
        waiting = stored(waiting.join(good, "base_date", "left_anti"), "days-to-fetch")
        failed = waiting.count()
        log.info("auction fetch: %d days failed attempt %d", failed, attempt)
        if not failed:
            break
    store.write_version(waiting, f"{root}/reports/failed_days")
    return fetched_items(spark, root)


def fetched_items(spark: SparkSession, root: str) -> DataFrame:
    """The landed auction items with the attempt that fetched them; no rows before the first."""
    schema = T.StructType([*A.PUBLISHED_SCHEMA.fields, T.StructField("attempt", T.IntegerType())])
    path = f"{root}/landed_auction_items"
    landed = spark.read.schema(schema).parquet(path) if store.exists(spark, path) else spark.createDataFrame([], schema)
    return landed.select(*FETCHED_COLUMNS)


def run_fetch_auction_days(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the recorded replies of every day through the daily fetch."""
    pages = read_table(spark, tables_dir, "auction_pages")
    return fetch_auction_days(pages.select("base_date"), recorded_source(pages), store_dir or new_run_dir(spark, "auction"))
