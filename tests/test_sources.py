"""Edge cases of the page sources, on small made-up API responses."""

import datetime as dt
import json

from pyspark.sql import functions as F

from petalcast.sources import auction as A
from petalcast.sources import weather as W

T0 = dt.datetime(2024, 2, 1, 14, 0, 0)
PAGE_SCHEMA = ("response_id bigint, run_id bigint, base_date string, flower_gubn int, current_page int, count_per_page int, "
               "status_code int, fetched_at timestamp, body string")


def item(i, **extra):
    rec = {"saleDate": "2024-02-01", "flowerGubn": "1", "pumName": "장미", "goodName": f"v{i}", "lvNm": "특",
           "maxAmt": 300, "minAmt": 100, "avgAmt": "200", "totAmt": 1000 + i, "totQty": 5}
    rec.update(extra)
    return rec


def body(items):
    return json.dumps({"response": {"resultCode": "0", "resultMsg": "OK", "numOfRows": len(items), "items": items}}, ensure_ascii=False)


def run_pages(run_id, per_category, size=3, start=0, minutes=0, status=None, day="2024-02-01", extra_last=False):
    """Pages of one run: per_category maps category -> item count; paging stops at a short page."""
    rows, rid = [], run_id * 100
    for cat in (1, 2, 3, 4):
        n, page, done = per_category[cat], 1, 0
        while True:
            chunk = [item(done + k) for k in range(min(size, n - done))]
            if extra_last and cat == 4 and chunk:
                chunk[-1]["remark"] = "late key"
            code = (status or {}).get((cat, page), 200)
            rows.append((rid, run_id, day, cat, page, size, code, T0 + dt.timedelta(minutes=minutes, seconds=rid % 100),
                         body(chunk) if code == 200 else None))
            rid += 1
            done += len(chunk)
            if code != 200 or len(chunk) < size:
                break
            page += 1
    return rows


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_paging_needs_a_short_last_page(spark):
    rows = run_pages(1, {1: 0, 2: 2, 3: 3, 4: 7})
    per_cat = {}
    for r in rows:
        per_cat[r[3]] = per_cat.get(r[3], 0) + 1
    assert per_cat == {1: 1, 2: 1, 3: 2, 4: 3}
    items = A.landed_auction_items(pages_df(spark, rows))
    assert items.count() == 12
    assert items.where("flower_gubn = 4").select(F.max("item_pos")).first()[0] == 2


def test_missing_final_page_makes_run_incomplete(spark):
    rows = [r for r in run_pages(1, {1: 3, 2: 1, 3: 1, 4: 1}) if not (r[3] == 1 and r[4] == 2)]
    status = A.run_status(A.parse_pages(pages_df(spark, rows))).first()
    assert status.complete is False


def test_failed_page_fails_the_run_and_a_retry_publishes(spark):
    failed = run_pages(1, {1: 7, 2: 1, 3: 1, 4: 1}, status={(1, 2): 503})
    assert A.landed_auction_items(pages_df(spark, failed)).count() == 0
    retry = run_pages(2, {1: 7, 2: 1, 3: 1, 4: 1}, minutes=65)
    items = A.landed_auction_items(pages_df(spark, failed + retry))
    assert items.count() == 10 and {r.run_id for r in items.select("run_id").distinct().collect()} == {2}
    day = A.day_status(pages_df(spark, failed + retry)).first()
    assert (day.runs, day.failed_runs, day.published_run_id, day.items, day.status) == (2, 1, 2, 10, "published")


def test_extra_key_in_a_later_item_fails_the_run(spark):
    rows = run_pages(1, {1: 1, 2: 1, 3: 1, 4: 2}, extra_last=True)
    status = A.run_status(A.parse_pages(pages_df(spark, rows))).first()
    assert status.complete is False and status.extra_keys == ["remark"]


def test_latest_complete_run_wins_and_empty_day_is_empty(spark):
    first = run_pages(1, {1: 2, 2: 0, 3: 0, 4: 0})
    late = run_pages(2, {1: 0, 2: 0, 3: 0, 4: 0}, minutes=60 * 24 * 5)
    day = A.day_status(pages_df(spark, first + late)).first()
    assert (day.published_run_id, day.items, day.status) == (2, 0, "empty")
    assert A.landed_auction_items(pages_df(spark, first + late)).count() == 0


def test_numbers_may_be_strings_and_bad_values_are_null(spark):
    rows = run_pages(1, {1: 1, 2: 0, 3: 0, 4: 0})
    odd = item(0, totAmt=None, totQty="12", maxAmt="12.5", avgAmt="abc")
    rows[0] = rows[0][:8] + (body([odd]),)
    got = A.landed_auction_items(pages_df(spark, rows)).first()
    assert (got.totAmt, got.totQty, got.maxAmt, got.avgAmt, got.flowerGubn) == (None, 12, None, None, 1)


def test_truncated_json_and_missing_items_are_not_ok(spark):
    rows = run_pages(1, {1: 1, 2: 0, 3: 0, 4: 0})
    broken = [rows[0][:8] + (rows[0][8][:40],), rows[1][:8] + ('{"response":{"resultCode":"99"}}',)]
    oks = {r.response_id: r.ok for r in A.parse_pages(pages_df(spark, broken + rows[2:])).collect()}
    assert oks[broken[0][0]] is False and oks[broken[1][0]] is False


WEATHER_SCHEMA = ("response_id bigint, stn_id bigint, start_dt string, end_dt string, page_no int, num_of_rows int, "
                  "status_code int, fetched_at timestamp, body string")


def weather_body(items):
    return json.dumps({"response": {"header": {"resultCode": "00", "resultMsg": "OK"},
                                    "body": {"items": {"item": items}, "totalCount": len(items)}}})


def test_latest_weather_response_wins_whatever_the_arrival_order(spark):
    old = {"stnId": "108", "tm": "2024-01-01", "avgTa": "1.0", "sumRn": ""}
    new = {"stnId": "108", "tm": "2024-01-01", "avgTa": "2.5", "iscs": "{비}1200-1300"}
    rows = [(2, 108, "20240101", "20240131", 1, 31, 200, T0 + dt.timedelta(days=10), weather_body([new])),
            (1, 108, "20240101", "20240131", 1, 31, 200, T0, weather_body([old])),
            (3, 108, "20240101", "20240131", 1, 31, 200, T0 + dt.timedelta(days=20), weather_body([new])[:30]),
            (4, 108, "20240101", "20240131", 1, 31, 200, T0 + dt.timedelta(days=30),
             json.dumps({"response": {"header": {"resultCode": "03", "resultMsg": "NO_DATA"}}}))]
    hist = W.weather_history(spark.createDataFrame(rows, WEATHER_SCHEMA))
    got = hist.collect()
    assert len(got) == 1 and got[0].avgTa == "2.5" and got[0].iscs == "{비}1200-1300" and got[0].sumRn is None
    assert "iscs" in hist.columns and "ddMes" in hist.columns


SCHOOL_SCHEMA = ("response_id bigint, fetch_id bigint, office_code string, school_code string, from_ymd string, to_ymd string, "
                 "p_index int, p_size int, status_code int, fetched_at timestamp, body string")


def xml_row(name, content="<EVENT_CNTNT></EVENT_CNTNT>"):
    tags = "".join(f"<{t}>{v}</{t}>" for t, v in [("ATPT_OFCDC_SC_CODE", "J10"), ("SD_SCHUL_CODE", "7000001"), ("AA_YMD", "20240207")])
    return f"<row>{tags}<EVENT_NM>{name}</EVENT_NM>{content}<LOAD_DTM/></row>"


def xml_page(total, rows, wrap=False):
    inner = "".join(rows)
    if wrap:
        inner = f"<rows>{inner}</rows>"
    return (f'<?xml version="1.0" encoding="UTF-8"?><SchoolSchedule><head><list_total_count>{total}</list_total_count>'
            f"<RESULT><CODE>R-000</CODE><MESSAGE>ok</MESSAGE></RESULT></head>{inner}</SchoolSchedule>")
