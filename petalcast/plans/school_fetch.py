"""Fetch the calendars of all listed schools, ask again for those that failed, and land complete months.

Replies come from a *source*, a function from the rows of a fetch plan and the number of the attempt to reply
rows.  ``api_source`` asks the API; ``recorded_source`` replays stored replies.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalcast.functions.text import strip_ws
from petalcast.session import new_run_dir, read_table, spread, stored
from petalcast.sinks import store
from petalcast.sources import school as S
from petalcast.sources.http import SCHOOL_PAGE_SIZE, Transport, fetch_school_pages
from petalcast.streaming.school import PAGE_SCHEMA, SCHOOL_KEY

log = logging.getLogger(__name__)

Source = Callable[[DataFrame, int], DataFrame]


def request_month() -> Column:
    """Month of a request as yyyyMM."""
    return F.substring("from_ymd", 1, 6)


def api_source(transport: Transport, page_size: int = SCHOOL_PAGE_SIZE) -> Source:
    """Replies of the API itself.  Fetch ids derive from the time of the attempt, so none is used twice."""
    def fetch(plan: DataFrame, attempt: int) -> DataFrame:
        return fetch_school_pages(plan, transport, attempt=time.time_ns(), page_size=page_size)

    return fetch


def recorded_source(pages: DataFrame) -> Source:
    """Stored replies: the first fetch of a school's month answers the first attempt, its next one the second."""
    pages = pages.withColumns({c: strip_ws(c) for c in ("office_code", "school_code")})
    fetches = pages.groupBy("fetch_id", request_month().alias("month6"), "office_code", "school_code").agg(F.max("fetched_at").alias("fetched_at"))
    answers = fetches.withColumn("attempt", F.row_number().over(Window.partitionBy(*SCHOOL_KEY).orderBy("fetched_at", "fetch_id")))

    def fetch(plan: DataFrame, attempt: int) -> DataFrame:
        wanted = answers.where(F.col("attempt") == attempt).join(plan.withColumn("month6", request_month()), SCHOOL_KEY, "left_semi")
        return pages.join(wanted, "fetch_id", "left_semi")

    return fetch


def land_months(rows: DataFrame, months: DataFrame, root: str) -> None:
    """Replace the stored rows of each of ``months`` (landed_month) by its ``rows``, or by none."""
    folder = f"{root}/landed_school_events"
    store.replace_partitions(rows.select(*S.LANDED_COLUMNS), folder, ["landed_month"])
    counts = months.join(rows.groupBy("landed_month").count(), "landed_month", "left").orderBy("landed_month")
    for month, count in counts.collect():
        if not count:
            store.replace_partition(rows.select(*S.LANDED_COLUMNS).limit(0), folder, "landed_month", month)
        log.info("school calendar %s: landed %d rows", month, count or 0)


def fetch_school_calendars(plan: DataFrame, source: Source, root: str, attempts: int = 2) -> DataFrame:
    """Fetch every school and month of ``plan`` and land the months in which all schools succeeded.

    Only schools without a complete fetch are asked for again, until ``attempts`` are used up.  The report
    ``failed_schools`` then names them, and their months keep the rows stored before.  Returns the
    calendar rows of each successful fetch with its ``attempt``, and whether the month was ``landed``.
    """
    spark = plan.sparkSession
    requests = stored(plan.withColumn("month6", request_month()).distinct(), "schools-to-fetch")
    waiting, successful = requests, []
    for attempt in range(1, attempts + 1):
        # the replies are stored before anything reads them, so no school is asked for twice in one attempt
        raw = store.write_version(source(waiting.drop("month6"), attempt), f"{root}/fetched_school_pages")
        parsed = stored(S.parse_pages(spread(spark.read.schema(PAGE_SCHEMA).parquet(raw))), "parsed-school-pages")
        good = stored(S.latest_complete(S.kept_fetches(parsed)), "complete-fetches")
        successful.append(S.calendar_rows(parsed, good).withColumn("attempt", F.lit(attempt)))
        waiting = stored(waiting.join(good, SCHOOL_KEY, "left_anti"), "schools-to-fetch")
        failed = waiting.count()
        log.info("school fetch: %d school-months failed attempt %d", failed, attempt)
        if not failed:
            break
    store.write_version(waiting.select("office_code", "school_code", "from_ymd", "to_ymd"), f"{root}/reports/failed_schools")
    for school in waiting.orderBy(*SCHOOL_KEY).take(20):
        log.warning("school fetch: no complete fetch of school %s/%s for %s", school.office_code, school.school_code, school.month6)

    month = F.concat_ws("-", F.substring("month6", 1, 4), F.substring("month6", 5, 2)).alias("landed_month")
    complete = stored(requests.select(month).distinct().join(waiting.select(month), "landed_month", "left_anti"), "complete-months")
    rows = reduce(DataFrame.unionByName, successful).join(complete.withColumn("landed", F.lit(True)), "landed_month", "left")
    rows = stored(rows.withColumn("landed", F.coalesce("landed", F.lit(False))), "school-rows")
    land_months(rows.where("landed"), complete, root)
    return rows.select(*S.LANDED_COLUMNS, "attempt", "landed")


def plan_of_recorded_months(codes: DataFrame, pages: DataFrame) -> DataFrame:
    """All listed schools for each month that ``pages`` has replies for."""
    months = pages.select(request_month().alias("month6")).distinct()
    first, last = (f"{m[:4]}-{m[4:]}" if m else "1970-01" for m in months.agg(F.min("month6"), F.max("month6")).first())
    return S.fetch_plan_range(codes, first, last).join(months, request_month() == F.col("month6"), "left_semi")


def run_fetch_school_calendars(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the recorded replies of every school and month through the fetch."""
    pages = read_table(spark, tables_dir, "school_schedule_pages")
    plan = plan_of_recorded_months(read_table(spark, tables_dir, "school_codes"), pages)
    return fetch_school_calendars(plan, recorded_source(pages), store_dir or new_run_dir(spark, "school"))
