"""The daily auction fetch, the live mart, the school key import and exact medians."""

import datetime as dt
import json
import os
import random
import statistics
from collections import defaultdict

import pytest

from petalcast.operators.median import exact_medians
from petalcast.plans import auction, auction_fetch, marts
from petalcast.plans.school_keys import KEY_FILE_HEADER, import_school_keys, school_keys
from petalcast.sources import auction as A
from petalcast.streaming import price_and_temp
from tests.compare import data_dir, normalized


def reply(response_id, run_id, day, category, page, items, status=200, page_size=2):
    """One made-up API reply; ``items`` are item objects, or None for a reply without any array."""
    body = json.dumps({"response": {"items": items} if items is not None else {}})
    return response_id, run_id, day, category, page, page_size, status, dt.datetime(2024, 1, 1), body


def item(day, amount=10, **more):
    return {"saleDate": day, "flowerGubn": "1", "pumName": "장미", "totAmt": str(amount), "totQty": "1", **more}


def run(run_id, day, first_pages=None, **options):
    """Replies of a whole run: ``first_pages`` for category 1, one empty page for each other category."""
    pages = first_pages if first_pages is not None else [[item(day)]]
    rows = [reply(run_id * 100 + n, run_id, day, 1, n, items, **options) for n, items in enumerate(pages, start=1)]
    return rows + [reply(run_id * 100 + 50 + c, run_id, day, c, 1, []) for c in (2, 3, 4)]


def fetched(spark, rows, root):
    pages = spark.createDataFrame(rows, A.PAGE_SCHEMA)
    got = auction_fetch.fetch_auction_days(pages.select("base_date"), auction_fetch.recorded_source(pages), root)
    return sorted((str(r.base_date), r.attempt, r.current_page, r.item_pos, r.totAmt) for r in got.collect())


def test_failed_days_are_tried_once_more(spark, store_dir):
    a, b, c, d = "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"
    rows = [
        *run(1, a), *run(2, a, [[item(a, 99)]]),  # succeeds at once: the later run is never asked for
        *run(3, b, status=500), *run(4, b, [[item(b, 1), item(b, 2)], [item(b, 3)], [item(b, 4)]]),  # page 3 is never asked for
        *run(5, c, [[item(c), item(c, extra="x")], []]), *run(6, c, None, status=500), *run(7, c),  # no third attempt
        *run(8, d, [[item(d), item(d)]]), *run(9, d, [None]),  # a full last page means that a reply is missing
    ]
    assert fetched(spark, rows, store_dir) == [(a, 1, 1, 0, 10), (b, 2, 1, 0, 1), (b, 2, 1, 1, 2), (b, 2, 2, 0, 3)]
    failed = auction_fetch.store.read_latest(spark, f"{store_dir}/reports/failed_days")
    assert sorted(r[0] for r in failed.collect()) == [c, d]


def test_days_without_items_keep_older_rows(spark, store_dir):
    day = "2024-01-01"
    assert fetched(spark, run(1, day), store_dir) == [(day, 1, 1, 0, 10)]
    assert fetched(spark, run(2, day, [[]]), store_dir) == [(day, 1, 1, 0, 10)]
    assert fetched(spark, run(3, day, [[item(day, 7)]]), store_dir) == [(day, 1, 1, 0, 7)]


def test_fetch_from_an_api(spark, store_dir):
    def transport(api, params):
        return 200, json.dumps({"response": {"items": [item(params["baseDate"])] if params["flowerGubn"] == 1 else []}})

    days = spark.createDataFrame([("2024-01-01",), ("2024-01-02",)], "base_date string")
    got = auction_fetch.fetch_auction_days(days, auction_fetch.api_source(transport), store_dir).collect()
    assert sorted((str(r.base_date), r.attempt, r.totAmt) for r in got) == [("2024-01-01", 1, 10), ("2024-01-02", 1, 10)]


def test_ingest_of_many_days_in_a_folder_with_capitals(spark, store_dir):
    rows = [r for n in range(1, 4) for r in run(n, f"2024-01-0{n}")] + run(4, None)
    landed = auction.ingest_auction_frame(spark.createDataFrame(rows, A.PAGE_SCHEMA), f"{store_dir}/Store")
    assert landed.where("base_date IS NOT NULL").count() == 3


def test_live_mart_equals_batch_jobs_and_restarts(spark, store_dir):
    tables = data_dir("sf0.001")
    mart = price_and_temp.run_live_price_and_temp(spark, tables, store_dir)
    pages = spark.read.parquet(os.path.join(tables, "auction_catchup_pages.parquet"))
    sums = defaultdict(lambda: [0, 0])
    for r in A.landed_auction_items(pages).collect():
        sums[r.base_date, r.run_id][0] += r.totAmt or 0
        sums[r.base_date, r.run_id][1] += r.totQty or 0
    temps = {r["date"]: r["avg_temp"] for r in marts.run_daily_avg_temp(spark, tables).toDF("date", "avg_temp").collect()}
    want = [(day, run_id, temps[day], amt / qty if qty else None) for (day, run_id), (amt, qty) in sums.items() if day in temps]
    assert normalized(mart.collect()) == normalized(want) and want
    again = price_and_temp.run_live_price_and_temp(spark, tables, store_dir)
    assert normalized(again.collect()) == normalized(want)


def test_school_keys_keep_values_and_find_columns_by_name(spark, store_dir):
    header = [KEY_FILE_HEADER[c] for c in ("school_name", "school_code", "office_code", "school_level", "office_name")]
    lines = [",".join(header), '"똠, ""방각""\n학교", 0012 ,B10,,서울', "가,1,C10,고등학교,", "가,1,C10,고등학교,"]
    path = f"{store_dir}/keys.csv"
    with open(path, "w", encoding="cp949", newline="") as out:
        out.write("\n".join(lines) + "\n")
    got = [tuple(r) for r in import_school_keys(spark, path, store_dir).collect()]
    assert sorted(got) == [("B10", "서울", " 0012 ", '똠, "방각"\n학교', None), *[("C10", None, "1", "가", "고등학교")] * 2]
    with open(path, "w", encoding="cp949") as out:
        out.write("학교명\n가\n")
    with pytest.raises(ValueError, match="행정표준코드"):
        import_school_keys(spark, path, store_dir)
    assert school_keys(spark, store_dir).count() == 3


def test_exact_medians(spark):
    draw = random.Random(3)
    rows = [(f"g{g}", draw.choice([0, 5, draw.randint(-50, 50), draw.randint(0, 10 ** 6)])) for g in range(8) for _ in range(g * 7 + 1)]
    rows += [("two", 1), ("two", 10 ** 9), ("none", None), (None, 4)]
    groups = defaultdict(list)
    for g, v in rows:
        if g is not None and v is not None:
            groups[g].append(v)
    got = exact_medians(spark.createDataFrame(rows, "g string, v bigint"), ["g"], "v").collect()
    assert {r["g"]: r["median"] for r in got} == {g: statistics.median(v) for g, v in groups.items()}
