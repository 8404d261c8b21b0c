"""Weather and school fetches: attempts, what is stored, what is reported, and live commands."""

import datetime as dt
import json
import os
import sys
import time
from collections import defaultdict

import pytest
from pyspark import cloudpickle

from petalcast.plans import calendar, live_fetch, weather_fetch
from petalcast.sinks import store
from petalcast.sources import http
from petalcast.streaming.school import PAGE_SCHEMA as SCHOOL_PAGES
from petalcast.streaming.weather import PAGE_SCHEMA as WEATHER_PAGES
from tests.compare import data_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weather_reply(response_id, station, minute, days, status=200, temp="1.0"):
    """One made-up reply for January 2024; ``days`` are the days with an item, None leaves the items out."""
    items = None if days is None else {"item": [{"tm": f"2024-01-{d:02d}", "avgTa": temp} for d in days]}
    body = json.dumps({"response": {"body": {"items": items} if items else {}}})
    return response_id, station, "20240101", "20240131", 1, 31, status, dt.datetime(2024, 2, 1, 0, minute), body


def test_failed_weather_requests_are_sent_once_more(spark, store_dir):
    rows = [weather_reply(1, 10, 0, [1, 2, 2]), weather_reply(2, 10, 5, [1], temp="9.0"),  # the later reply is never asked for
            weather_reply(3, 20, 5, [1]), weather_reply(4, 20, 1, [], temp="8.0"),  # no items: a failure
            weather_reply(5, 30, 0, [1], status=500), weather_reply(6, 30, 1, None), weather_reply(7, 30, 2, [1]),  # no third attempt
            weather_reply(8, 40, 0, None)]
    pages = spark.createDataFrame(rows, WEATHER_PAGES)
    got = weather_fetch.fetch_weather_history(pages, weather_fetch.recorded_source(pages), store_dir)
    assert sorted((r.stn_id, r.attempt, r.item_pos, r.tm[-2:], r.avgTa) for r in got.collect()) == [
        (10, 1, 0, "01", "1.0"), (10, 1, 1, "02", "1.0"), (10, 1, 2, "02", "1.0"), (20, 2, 0, "01", "1.0")]
    assert sorted(r.stn_id for r in store.read_latest(spark, f"{store_dir}/reports/failed_weather_requests").collect()) == [30, 40]


def history(spark, root):
    return sorted((r.stn_id, r.tm[-2:], r.avgTa) for r in store.read_latest(spark, f"{root}/weather_history").collect())


def test_fetched_days_replace_stored_ones_and_others_stay(spark, store_dir):
    for temp, days in (("1.0", [1, 2]), ("5.0", [2, 3])):
        pages = spark.createDataFrame([weather_reply(1, 10, 0, days, temp=temp)], WEATHER_PAGES)
        weather_fetch.fetch_weather_history(pages, weather_fetch.recorded_source(pages), store_dir)
    assert history(spark, store_dir) == [(10, "01", "1.0"), (10, "02", "5.0"), (10, "03", "5.0")]
    nothing = spark.createDataFrame([], WEATHER_PAGES)
    assert weather_fetch.fetch_weather_history(nothing, weather_fetch.recorded_source(nothing), store_dir).count() == 0
    assert len(history(spark, store_dir)) == 3


def test_replayed_weather_equals_plain_computation(spark, store_dir):
    tables = data_dir("sf0.001")
    replies = defaultdict(list)
    for r in spark.read.parquet(os.path.join(tables, "weather_pages.parquet")).orderBy("fetched_at", "response_id").collect():
        replies[r.stn_id, r.start_dt, r.end_dt].append(r)
    want = []
    for request, answers in replies.items():
        for attempt, r in enumerate(answers[:2], start=1):
            try:
                items = json.loads(r.body)["response"]["body"]["items"]["item"] if r.status_code == 200 else []
            except (TypeError, ValueError, KeyError):
                items = []
            if isinstance(items, list) and items:
                want += [(*request, attempt, k, i.get("tm"), i.get("avgTa"), i.get("iscs")) for k, i in enumerate(items)]
                break
    got = weather_fetch.run_fetch_weather_history(spark, tables, store_dir).select(
        "stn_id", "start_dt", "end_dt", "attempt", "item_pos", "tm", "avgTa", "iscs").collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got) and want


def school_page(fetch_id, school, month, minute, names, total=None, page=1, status=200):
    """One made-up page of a school's calendar; ``names`` are its events."""
    rows = "".join(f"<row><SD_SCHUL_CODE>{school}</SD_SCHUL_CODE><EVENT_NM>{n}</EVENT_NM></row>" for n in names)
    body = f"<SchoolSchedule><head><list_total_count>{len(names) if total is None else total}</list_total_count></head>{rows}</SchoolSchedule>"
    return (fetch_id * 10 + page, fetch_id, "J10", school, f"{month}01", f"{month}28", page, 5, status, dt.datetime(2024, 3, 1, 0, minute),
            body if names or total == 0 else "<RESULT><CODE>R-200</CODE></RESULT>")


def test_month_that_cannot_land_names_its_school(spark, store_dir):
    pages = spark.createDataFrame([school_page(1, "7000009", "202401", 0, ["a"], total=3)], SCHOOL_PAGES)
    with pytest.raises(RuntimeError, match="J10/7000009 in 202401"):
        calendar.land_school_frame(pages, store_dir, "2024-01")


class FakeApi:
    """Answers like the three APIs (made up for the test) and refuses requests without the key."""

    def __init__(self, base_urls, key_param, key):
        self.key = key

    def __call__(self, api, params):
        if self.key != "made-up key":
            return 403, None
        if api == "auction":
            return 200, json.dumps({"response": {"items": [{"saleDate": params["baseDate"], "pumName": "장미"}] if params["flowerGubn"] == 1 else []}})
        if api == "weather":
            return 200, json.dumps({"response": {"body": {"items": {"item": [{"tm": params["startDt"]}]}}}})
        return 200, "<RESULT><CODE>R-200</CODE></RESULT>"


def test_live_commands_fetch_what_is_missing(spark, store_dir, monkeypatch):
    monkeypatch.setattr(live_fetch, "HttpTransport", FakeApi)
    monkeypatch.setenv(live_fetch.KEY_VARIABLE, "made-up key")
    tables, options = data_dir("sf0.001"), {"url": "https://api.example", "per_second": 1000}
    days = live_fetch.run_fetch_live_auction(spark, tables, store_dir, first_day="2024-01-01", last_day="2024-01-03", **options)
    assert days.count() == 3
    recorded = [weather_reply(1, 10, 0, [1]), weather_reply(2, 20, 0, [1], status=500), weather_reply(3, 30, 0, [])]
    spark.createDataFrame(recorded, WEATHER_PAGES).write.parquet(f"{store_dir}/tables/weather_pages.parquet")
    for _ in range(2):
        fetched = live_fetch.run_fetch_live_weather(spark, f"{store_dir}/tables", store_dir, **options)
        assert sorted((r.stn_id, r.tm) for r in fetched.collect()) == [(20, "20240101"), (30, "20240101")]
    replies = spark.read.parquet(f"{store_dir}/fetched_weather_pages/version=*")
    assert replies.count() == replies.select("response_id").distinct().count() == 4
    assert live_fetch.run_fetch_live_schools(spark, tables, store_dir, month="2024-02", **options).count() == 0
    assert store.exists(spark, f"{store_dir}/landed_school_events/landed_month=2024-02")


def test_history_of_new_stations_is_read_month_by_month(spark, store_dir, monkeypatch):
    monkeypatch.setattr(live_fetch, "HttpTransport", FakeApi)
    monkeypatch.setenv(live_fetch.KEY_VARIABLE, "made-up key")
    span = {"first_day": "2023-12-30", "last_day": "2024-02-01", "url": "https://api.example", "per_second": 1000}
    got = live_fetch.run_fetch_live_stations(spark, "", store_dir, stations="20, 10,10", **span)
    firsts = ["20231230", "20240101", "20240201"]
    assert sorted((r.stn_id, r.tm) for r in got.collect()) == [(s, d) for s in (10, 20) for d in firsts]
    replies = spark.read.parquet(f"{store_dir}/fetched_weather_pages/version=*").where("stn_id = 10").orderBy("start_dt").collect()
    assert [(r.start_dt, r.end_dt, r.num_of_rows) for r in replies] == list(zip(firsts, ["20231231", "20240131", "20240201"], [2, 31, 1]))
    more = live_fetch.run_fetch_live_stations(spark, "", store_dir, stations=30, **span)
    assert more.count() == 9
    assert spark.read.format("daily_weather").options(stations="10", start="2024-01-02", end="2024-01-01").load().count() == 0
    with pytest.raises(Exception, match="needs the options start, end"):
        spark.read.format("daily_weather").options(stations="10").load().count()


def test_paced_requests_keep_their_distance():
    paced = http.Paced(lambda api, params: (200, api), per_second=40, tasks=2)
    start = time.monotonic()
    assert [paced("weather", {}) for _ in range(4)] == [(200, "weather")] * 4
    assert time.monotonic() - start >= 0.149
