"""Executor-side API fetching with a recorded transport, and CSV imports."""

import json
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from petalcast.sources import auction as A
from petalcast.sources import http
from petalcast.sources import weather as W

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordedAuction:
    """A fake auction API (made up for the test): ``counts`` items per category, optional failures."""

    def __init__(self, counts, fail=None):
        self.counts, self.fail = counts, fail or set()

    def __call__(self, api, params):
        cat, page, size = params["flowerGubn"], params["currentPage"], params["countPerPage"]
        if (cat, page) in self.fail:
            return 503, None
        n = max(0, min(size, self.counts[cat] - (page - 1) * size))
        items = [{"saleDate": params["baseDate"], "flowerGubn": str(cat), "pumName": "장미", "goodName": f"g{i}", "lvNm": "특",
                  "maxAmt": 3, "minAmt": 1, "avgAmt": 2, "totAmt": 10, "totQty": 1} for i in range(n)]
        return 200, json.dumps({"response": {"resultCode": "0", "items": items}})


def requests(spark, run_id=1):
    return spark.createDataFrame([(run_id, "2024-02-01")], "run_id bigint, base_date string")


def test_auction_paging_request_counts(spark):
    pages = http.fetch_auction_pages(requests(spark), RecordedAuction({1: 0, 2: 2, 3: 3, 4: 7}), page_size=3, parallelism=2)
    per_cat = {r.flower_gubn: r.n for r in pages.groupBy("flower_gubn").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_cat == {1: 1, 2: 1, 3: 2, 4: 3}
    assert A.landed_auction_items(pages).count() == 12


def test_auction_failure_stops_the_run_and_publishes_nothing(spark):
    pages = http.fetch_auction_pages(requests(spark), RecordedAuction({1: 7, 2: 1, 3: 1, 4: 1}, fail={(1, 2)}), page_size=3)
    assert pages.count() == 2  # page 1, then the failed page 2; later categories are not requested
    assert A.landed_auction_items(pages).count() == 0


class RecordedWeather:
    """A fake weather API (made up for the test) answering one item per requested day."""

    def __call__(self, api, params):
        items = [{"stnId": str(params["stnIds"]), "tm": f"2024-01-{d:02d}", "avgTa": "1.5"} for d in range(1, params["numOfRows"] + 1)]
        return 200, json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": items}}}})


def test_weather_request_is_sized_to_the_day_count(spark):
    reqs = spark.createDataFrame([(108, "20240101", "20240131")], "stn_id bigint, start_dt string, end_dt string")
    pages = http.fetch_weather_pages(reqs, RecordedWeather())
    assert pages.first().num_of_rows == 31
    assert W.daily_avg_temp(W.weather_history(pages, keys=list(W.WEATHER_KEYS))).count() == 31


class RecordedSchool:
    """A fake school-calendar API (made up for the test) holding ``n`` rows for one school."""

    def __init__(self, n):
        self.n = n

    def __call__(self, api, params):
        if params["SD_SCHUL_CODE"] == "7000002":
            return 200, '<?xml version="1.0" encoding="UTF-8"?><RESULT><CODE>R-200</CODE></RESULT>'
        start = (params["pIndex"] - 1) * params["pSize"]
        rows = "".join(f"<row><SD_SCHUL_CODE>7000001</SD_SCHUL_CODE><EVENT_NM>e{i}</EVENT_NM><AA_YMD>20240207</AA_YMD></row>"
                       for i in range(start, min(self.n, start + params["pSize"])))
        return 200, (f"<SchoolSchedule><head><list_total_count>{self.n}</list_total_count><RESULT><CODE>R-000</CODE></RESULT>"
                     f"</head>{rows}</SchoolSchedule>")


def test_weather_requests_end_yesterday_on_the_first_of_a_month(spark):
    stations = spark.createDataFrame([(108,)], "stn_id bigint")
    got = [tuple(r) for r in http.weather_requests(stations, "2024-01-15", "2024-03-01").orderBy("start_dt").collect()]
    assert got == [(108, "20240115", "20240131", 17), (108, "20240201", "20240229", 29)]


def test_unlanded_month_is_an_error(spark, store_dir):
    from petalcast.plans import calendar

    with pytest.raises(calendar.MonthNotLanded):
        calendar.run_daily_graduation_counts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), store_dir, run_date="2030-01-01")


def test_command_line_runs_a_job_with_parameters(spark, store_dir):
    from petalcast.__main__ import _value, main

    assert (_value("10"), _value("0.5"), _value("2024-02-01")) == (10, 0.5, "2024-02-01")
    out = os.path.join(store_dir, "out")
    assert main(["load_event_list", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--store", store_dir,
                 "--param", "budget=10", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_fetched_pages_go_through_the_ingest(spark, store_dir):
    from petalcast.plans import auction

    pages = http.fetch_auction_pages(requests(spark, run_id=7), RecordedAuction({1: 4, 2: 1, 3: 0, 4: 2}), page_size=3)
    landed = auction.ingest_auction_frame(pages, store_dir)
    assert landed.count() == 7 and {r.run_id for r in landed.select("run_id").collect()} == {7}
