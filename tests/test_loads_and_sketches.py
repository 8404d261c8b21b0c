"""Typed loads under the bad-row budget, lossless CSV snapshots, and the approximate queries."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from petalcast.plans import calendar, sales
from petalcast.sinks import store
from petalcast.sinks.csv import read_csv_snapshot, write_csv_snapshot
from petalcast.sources.typed_load import BadRowBudgetExceeded
from tests.compare import data_dir


def event_list_with_bad_rows(n_bad: int) -> str:
    """A stored event list folder with ``n_bad`` rows that fail typing (made-up rows)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    good = [("2024-02-14", "발렌타인데이", "3"), ("2024-05-08", None, ""), ("2024-05-15", "스승의날", None)]
    bad = [("2024-02-30", "x", "1"), ("2024-02-01", "x", "2.0"), ("2024-02-01 00:00:00", "x", "1"), ("2024-2-1", "x", "+"),
           ("2024-03-01", "x", " 7"), ("date", "event_name", "event_count")]
    rows = good + [bad[i % len(bad)] for i in range(n_bad)]
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    table = pa.table({k: [r[i] for r in rows] for i, k in enumerate(("event_date", "event_name", "event_count"))})
    pq.write_table(table, os.path.join(folder, "event_list.parquet"))
    return folder


def test_ten_bad_rows_load_and_eleven_fail_keeping_the_table(spark, store_dir):
    loaded = calendar.run_load_event_list(spark, event_list_with_bad_rows(10), store_dir)
    assert loaded.count() == 3
    before = store.latest_path(spark, f"{store_dir}/tables/event_list")
    with pytest.raises(BadRowBudgetExceeded):
        calendar.run_load_event_list(spark, event_list_with_bad_rows(11), store_dir)
    assert store.latest_path(spark, f"{store_dir}/tables/event_list") == before


def test_csv_snapshot_round_trip_is_lossless(spark, store_dir):
    # made-up values with separators, quotes, line breaks, outer spaces, empty strings and NULLs
    rows = [("1", "a,b", 'say "hi"', "line1\nline2", "  padded  ", ""), ("2", None, "", " ", "\\", "N")]
    df = spark.createDataFrame(rows, "stn_id string, a string, b string, c string, d string, e string")
    path = write_csv_snapshot(df, f"{store_dir}/snapshot")
    back = read_csv_snapshot(spark, path, df.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_snapshot_refuses_the_null_token(spark, store_dir):
    df = spark.createDataFrame([("\\N",)], "a string")
    with pytest.raises(ValueError):
        write_csv_snapshot(df, f"{store_dir}/snapshot")


@pytest.fixture(scope="module")
def lots(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), "auction_lots.parquet"))


def test_distinct_varieties_within_error_budget(lots):
    approx = {r.month: r.varieties for r in sales.approx_distinct_varieties(lots).collect()}
    base = lots.where("saleDate IS NOT NULL AND goodName IS NOT NULL")
    exact = {r.month: r.n for r in base.groupBy(F.date_format("saleDate", "yyyy-MM").alias("month")).agg(
        F.countDistinct("pumName", "goodName").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_are_values_within_rank_tolerance(lots):
    got = sales.approx_item_price_quantiles(lots).collect()
    values = {}
    for r in lots.where("saleDate IS NOT NULL AND avgAmt IS NOT NULL").select(
            "pumName", F.date_format("saleDate", "yyyy-MM").alias("m"), "avgAmt").collect():
        values.setdefault((r.pumName, r.m), []).append(r.avgAmt)
    for r in got:
        v = sorted(values[(r.pum_name, r.month)])
        n = len(v)
        assert r.lots == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_varieties_hold_every_variety_above_one_percent(lots):
    got = {(r.month, r.pum_name, r.good_name) for r in sales.approx_heavy_varieties(lots).collect()}
    base = lots.where("saleDate IS NOT NULL").withColumn("month", F.date_format("saleDate", "yyyy-MM"))
    totals = {r.month: r.n for r in base.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in base.groupBy("month", "pumName", "goodName").agg(F.count(F.lit(1)).alias("n")).collect():
        share = r.n / totals[r.month]
        key = (r.month, r.pumName, r.goodName)
        if share >= 0.01:
            assert key in got
        if share < 0.008:
            assert key not in got


def test_sample_rate_per_category_and_repeatable(lots):
    sample = sales.stratified_lot_sample(lots, seed=7)
    again = sales.stratified_lot_sample(lots, seed=7)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    n = {r.flowerGubn: r.n for r in lots.groupBy("flowerGubn").agg(F.count(F.lit(1)).alias("n")).collect()}
    k = {r.flowerGubn: r.n for r in sample.groupBy("flowerGubn").agg(F.count(F.lit(1)).alias("n")).collect()}
    for g, total in n.items():
        assert abs(k.get(g, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 2
    assert sample.subtract(lots).count() == 0


def test_variety_names_are_normalised(spark):
    # made-up variety names: decomposed Hangul and stray spaces must fold into one variety
    import unicodedata

    decomposed = unicodedata.normalize("NFD", "하나레")
    rows = [("2024-01-02", "국화", "하나레"), ("2024-01-03", "국화", f"  {decomposed} "), ("2024-01-03", "국화", "하나레  (대)"),
            ("2024-01-04", "국화", "하나레 (대)"), ("2024-01-04", "국화", None)]
    df = spark.createDataFrame([(r[0], 1, r[1], r[2]) for r in rows], "d string, flowerGubn int, pumName string, goodName string")
    df = df.select(F.to_date("d").alias("saleDate"), "flowerGubn", "pumName", "goodName")
    got = {(r.variety, r.lots, r.sale_days) for r in sales.variety_first_seen(df).collect()}
    assert got == {("하나레", 2, 2), ("하나레 (대)", 2, 2)}


def test_mart_refresh_is_all_or_nothing(spark, store_dir):
    from petalcast.plans import marts

    good = data_dir("sf0.001")
    first = {r.mart: r.rows for r in marts.run_daily_mart_refresh(spark, good, store_dir).collect()}
    assert set(first) == set(marts.MART_NAMES) and all(v > 0 for v in first.values())
    released = store.latest_path(spark, f"{store_dir}/marts", require=store.RELEASE_MARKER)

    broken = event_list_with_bad_rows(11)  # an event list over the budget makes the event mart fail
    for name in os.listdir(good):
        if name != "event_list.parquet":
            os.symlink(os.path.join(good, name), os.path.join(broken, name))
    with pytest.raises(BadRowBudgetExceeded):
        marts.run_daily_mart_refresh(spark, broken, store_dir)
    assert store.latest_path(spark, f"{store_dir}/marts", require=store.RELEASE_MARKER) == released
    assert marts.read_released_mart(spark, store_dir, "daily_price_and_temp").count() == first["daily_price_and_temp"]
