"""Fetch daily weather from the API, try failed requests again, and bring the stored history up to date.

Replies come from a *source*, a function from the requests wanted and the number of the attempt to reply
rows.  ``api_source`` asks the API; ``recorded_source`` replays stored replies.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalcast.operators.merge import merge_new_wins
from petalcast.session import new_run_dir, read_table, spread, stored
from petalcast.sinks import store
from petalcast.sources import weather as W
from petalcast.sources.http import Transport, fetch_weather_pages
from petalcast.streaming.weather import PAGE_SCHEMA

log = logging.getLogger(__name__)

Source = Callable[[DataFrame, int], DataFrame]

REQUEST = ["stn_id", "start_dt", "end_dt"]


def api_source(transport: Transport) -> Source:
    """Replies of the API itself.  Response ids derive from the time of the attempt, so none is used twice."""
    def fetch(requests: DataFrame, attempt: int) -> DataFrame:
        return fetch_weather_pages(requests, transport, attempt=time.time_ns())

    return fetch


def recorded_source(pages: DataFrame) -> Source:
    """Stored replies: a request's first reply answers the first attempt, its next one the second."""
    order = Window.partitionBy(*REQUEST).orderBy("fetched_at", "response_id")
    answers = pages.select("response_id", "fetched_at", *REQUEST).withColumn("attempt", F.row_number().over(order))

    def fetch(requests: DataFrame, attempt: int) -> DataFrame:
        wanted = answers.where(F.col("attempt") == attempt).join(requests, REQUEST, "left_semi")
        return pages.join(wanted, "response_id", "left_semi")

    return fetch


def update_history(items: DataFrame, root: str) -> DataFrame:
    """Merge fetched items (stn_id, tm, item, fetched_at, response_id) into the history stored under ``root``:
    days fetched now replace stored ones, all others stay."""
    spark = items.sparkSession
    newest = W.latest_items(items)
    history = newest.select("stn_id", *[F.col("item")[k].alias(k) for k in W.item_keys(newest)])
    before = store.read_latest(spark, f"{root}/weather_history")
    if before is not None:
        history = merge_new_wins(history, before, ["stn_id", "tm"])
    return spark.read.parquet(store.write_version(history, f"{root}/weather_history"))


def add_replies(replies: DataFrame, root: str) -> DataFrame:
    """Store replies once, merge their items into the history under ``root``, and log requests without any."""
    spark = replies.sparkSession
    raw = store.write_version(replies, f"{root}/fetched_weather_pages")
    parsed = stored(W.parse_responses(spread(spark.read.schema(PAGE_SCHEMA).parquet(raw))), "parsed-weather")
    failed = parsed.where("coalesce(size(items), 0) <= 0")
    log.info("weather fetch: %d requests without items, such as %s", failed.count(), [tuple(r) for r in failed.select(*REQUEST).take(10)])
    return update_history(W.candidate_items(parsed), root)


def fetch_weather_history(requests: DataFrame, source: Source, root: str, attempts: int = 2) -> DataFrame:
    """Send ``requests`` (stn_id, start_dt, end_dt) and return the items of each one's successful attempt.

    A failed request is sent again until ``attempts`` are used up, and then listed in the report
    ``failed_weather_requests``.  An attempt succeeds when its reply holds at least one item.
    """
    spark = requests.sparkSession
    waiting = stored(requests.select(*REQUEST).distinct(), "weather-requests")
    successful = []
    for attempt in range(1, attempts + 1):
        # the replies are stored before anything reads them, so no request is sent twice in one attempt
        raw = store.write_version(source(waiting, attempt), f"{root}/fetched_weather_pages")
        replies = stored(W.parse_responses(spread(spark.read.schema(PAGE_SCHEMA).parquet(raw))), "parsed-weather")
        good = replies.where("size(items) > 0").withColumn("attempt", F.lit(attempt))
        successful.append(good)
        waiting = stored(waiting.join(good, REQUEST, "left_anti"), "weather-requests")
        failed = waiting.count()
        log.info("weather fetch: %d requests failed attempt %d", failed, attempt)
        if not failed:
            break
    store.write_version(waiting, f"{root}/reports/failed_weather_requests")
    items = reduce(DataFrame.unionByName, successful).select(
        *REQUEST, "response_id", "fetched_at", "attempt", F.posexplode("items").alias("item_pos", "item")).where("item IS NOT NULL")
    items = items.withColumn("tm", F.col("item")["tm"])
    update_history(items, root)
    return items.select(*REQUEST, "attempt", "item_pos", *[F.col("item")[k].alias(k) for k in W.item_keys(items)])


def run_fetch_weather_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the recorded replies to every request through the fetch."""
    pages = read_table(spark, tables_dir, "weather_pages")
    return fetch_weather_history(pages.select(*REQUEST), recorded_source(pages), store_dir or new_run_dir(spark, "weather"))
