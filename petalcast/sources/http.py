"""Fetching the three APIs on executors.

A *request table* (one row per fetch run, station-month or school-month) is spread over tasks
and each task pages through its requests with an injected *transport*: a picklable callable
``transport(api, params) -> (status_code, body_text)``.  Production passes ``HttpTransport``;
tests pass a fake that serves recorded bodies.  The output has the schema of the recorded page
tables, so the same Spark parsers apply.  Write the fetched pages to storage before parsing:
Spark may recompute a partition, and a stored copy keeps the API from being called again.

API keys live only inside the transport, never in the request table, the pages or any URL
that is stored.  The number of partitions caps the concurrency against each API, and ``Paced`` the
requests per second of all tasks together.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalcast.streaming.auction import PAGE_SCHEMA as AUCTION_PAGE_SCHEMA
from petalcast.streaming.school import PAGE_SCHEMA as SCHOOL_PAGE_SCHEMA
from petalcast.streaming.weather import PAGE_SCHEMA as WEATHER_PAGE_SCHEMA

# The fetch loops run on executors; ship them with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, dict], "tuple[int, str | None]"]

AUCTION_PAGE_SIZE = 3000
SCHOOL_PAGE_SIZE = 1000
CATEGORIES = (1, 2, 3, 4)


class HttpTransport:
    """GET ``base_urls[api]`` with the request parameters plus the API key, with bounded retries."""

    def __init__(self, base_urls: dict[str, str], key_param: str, key: str, timeout: float = 30.0,
                 retries: int = 2, backoff: float = 2.0):
        self.base_urls, self.key_param, self.key = base_urls, key_param, key
        self.timeout, self.retries, self.backoff = timeout, retries, backoff

    def __call__(self, api: str, params: dict) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({**params, self.key_param: self.key})
        url = f"{self.base_urls[api]}?{query}"
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as exc:
                status, body = exc.code, None
            except (urllib.error.URLError, TimeoutError, ConnectionError):
                status, body = 599, None
            if attempt < self.retries:
                time.sleep(self.backoff * (attempt + 1))
        return status, body


class Paced:
    """A transport that keeps ``tasks`` concurrent tasks together within ``per_second`` requests a second.

    Each task has a copy of its own, in which a request takes at least the task's share of the time.
    """

    def __init__(self, transport: Transport, per_second: float, tasks: int):
        self.transport, self.pause = transport, tasks / per_second

    def __call__(self, api: str, params: dict) -> tuple[int, str | None]:
        end = time.monotonic() + self.pause
        reply = self.transport(api, params)
        time.sleep(max(0.0, end - time.monotonic()))
        return reply


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _count_auction_items(body: str | None) -> int | None:
    """Number of items on an auction page, or None when the body is not a usable reply."""
    import json

    try:
        items = json.loads(body)["response"]["items"]
    except (TypeError, ValueError, KeyError):
        return None
    return len(items) if isinstance(items, list) else None


def auction_fetcher(transport: Transport, page_size: int = AUCTION_PAGE_SIZE):
    """mapInPandas function: for each (run_id, base_date) request, categories 1-4 in order, pages
    from 1 until a page holds fewer than ``page_size`` items; the run stops at its first failure."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            out = []
            for run_id, base_date in zip(requests["run_id"], requests["base_date"]):
                seq, failed = 0, False
                for cat in CATEGORIES:
                    page = 1
                    while not failed:
                        params = {"kind": "f001", "baseDate": base_date, "flowerGubn": cat, "dataType": "json",
                                  "countPerPage": page_size, "currentPage": page}
                        status, body = transport("auction", params)
                        out.append((int(run_id) * 10000 + seq, int(run_id), base_date, cat, page, page_size, int(status), _now(),
                                    body))
                        seq += 1
                        n = _count_auction_items(body) if status == 200 else None
                        if n is None:
                            failed = True
                        elif n < page_size:
                            break
                        page += 1
                    if failed:
                        break
            yield pd.DataFrame(out, columns=AUCTION_PAGE_SCHEMA.fieldNames())

    return fetch


def fetch_auction_pages(requests: DataFrame, transport: Transport, page_size: int = AUCTION_PAGE_SIZE,
                        parallelism: int | None = None) -> DataFrame:
    """Pages for every (run_id, base_date) request row; one task handles whole runs."""
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.select("run_id", "base_date").repartition(n, "run_id")
    return spread.mapInPandas(auction_fetcher(transport, page_size), AUCTION_PAGE_SCHEMA)


def weather_reply(transport: Transport, response_id: int, station: int, start: str, end: str) -> tuple:
    """Reply row to one request, which is sized to the inclusive day count of ``start`` to ``end`` (yyyyMMdd)."""
    days = (dt.datetime.strptime(end, "%Y%m%d") - dt.datetime.strptime(start, "%Y%m%d")).days + 1
    params = {"pageNo": 1, "numOfRows": days, "dataType": "JSON", "dataCd": "ASOS", "dateCd": "DAY",
              "startDt": start, "endDt": end, "stnIds": station}
    status, body = transport("weather", params)
    return response_id, station, start, end, 1, days, int(status), _now(), body


def weather_fetcher(transport: Transport):
    """mapInPandas function: one reply per (response_id, stn_id, start_dt, end_dt)."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            out = [weather_reply(transport, int(rid), int(stn), start, end) for rid, stn, start, end in zip(
                requests["response_id"], requests["stn_id"], requests["start_dt"], requests["end_dt"])]
            yield pd.DataFrame(out, columns=WEATHER_PAGE_SCHEMA.fieldNames())

    return fetch


def fetch_weather_pages(requests: DataFrame, transport: Transport, attempt: int = 1, parallelism: int | None = None) -> DataFrame:
    """One reply per row of ``requests``: stn_id, start_dt, end_dt (yyyyMMdd).

    ``attempt`` numbers the fetch round: a request sent again gets a new response id, a recomputed
    partition keeps its ids.
    """
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    response_id = F.xxhash64("stn_id", "start_dt", "end_dt", F.lit(attempt))
    numbered = requests.select(response_id.alias("response_id"), "stn_id", "start_dt", "end_dt")
    return numbered.repartition(n).mapInPandas(weather_fetcher(transport), WEATHER_PAGE_SCHEMA)


_TOTAL = re.compile(r"<list_total_count>\s*(\d+)\s*</list_total_count>")
_ROW = re.compile(r"<row[\s>]")


def school_fetcher(transport: Transport, page_size: int = SCHOOL_PAGE_SIZE):
    """Per school-month request, pages from 1 until the rows seen reach ``list_total_count``
    (or the school answers with no data); a failed page ends that fetch."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            out = []
            for fid, office, school, start, end in zip(requests["fetch_id"], requests["office_code"], requests["school_code"],
                                                       requests["from_ymd"], requests["to_ymd"]):
                page, seen = 1, 0
                while True:
                    params = {"Type": "xml", "pIndex": page, "pSize": page_size, "ATPT_OFCDC_SC_CODE": office,
                              "SD_SCHUL_CODE": school, "AA_FROM_YMD": start, "AA_TO_YMD": end}
                    status, body = transport("school", params)
                    out.append((int(fid) * 1000 + page, int(fid), office, school, start, end, page, page_size, int(status), _now(), body))
                    if status != 200 or body is None:
                        break
                    total = _TOTAL.search(body)
                    seen += len(_ROW.findall(body))
                    if total is None or seen >= int(total.group(1)) or page * page_size >= int(total.group(1)):
                        break
                    page += 1
            yield pd.DataFrame(out, columns=SCHOOL_PAGE_SCHEMA.fieldNames())

    return fetch


def fetch_school_pages(plan: DataFrame, transport: Transport, attempt: int = 1, page_size: int = SCHOOL_PAGE_SIZE,
                       parallelism: int | None = None) -> DataFrame:
    """Pages for every row of a fetch plan (office_code, school_code, from_ymd, to_ymd).

    ``attempt`` numbers the fetch round, so a retry round gets new fetch ids while a recomputed
    partition keeps its ids.
    """
    n = parallelism or plan.sparkSession.sparkContext.defaultParallelism
    fetch_id = F.abs(F.xxhash64("office_code", "school_code", "from_ymd", F.lit(attempt))) % F.lit(10**15)
    numbered = plan.select(fetch_id.alias("fetch_id"),
                           "office_code", "school_code", "from_ymd", "to_ymd")
    return numbered.repartition(n).mapInPandas(school_fetcher(transport, page_size), SCHOOL_PAGE_SCHEMA)


def auction_requests(spark, start: str, end: str, run_base: int) -> DataFrame:
    """Catch-up requests: one fetch run per day from ``start`` to ``end`` (both included), with
    run ids ``run_base + day offset`` so a recomputed partition asks for the same runs."""
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    days = spark.range(1).select(F.explode(F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day"))).otherwise(F.array())).alias("d"))
    return days.select((F.lit(run_base) + F.datediff("d", s)).cast("bigint").alias("run_id"),
                       F.date_format("d", "yyyy-MM-dd").alias("base_date"))


def weather_requests(stations: DataFrame, start: str, as_of: str) -> DataFrame:
    """One request per station and month from ``start`` through the day before ``as_of``.

    The last month ends yesterday; each request asks for its inclusive day count.  ``stations``
    has a ``stn_id`` column.
    """
    from petalcast.functions.dates import format_compact, inclusive_day_count, previous_day

    first = F.to_date(F.lit(start))
    last = previous_day(as_of)
    months = F.when(first <= last, F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))).otherwise(F.array())
    per_month = stations.select("stn_id", F.explode(months).alias("m")).select(
        "stn_id", F.greatest(F.col("m"), first).alias("s"), F.least(F.last_day("m"), last).alias("e"))
    return per_month.select("stn_id", format_compact("s").alias("start_dt"), format_compact("e").alias("end_dt"),
                            inclusive_day_count("s", "e").cast("int").alias("num_of_rows"))
