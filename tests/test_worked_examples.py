"""Small hand-worked cases for the marts and the monthly calendar cycle."""

import datetime as dt

from pyspark.sql import functions as F

from petalcast.plans import calendar, marts

D = dt.date.fromisoformat
LOTS_SCHEMA = "saleDate date, flowerGubn int, pumName string, goodName string, lvNm string, maxAmt bigint, minAmt bigint, avgAmt bigint, totAmt bigint, totQty bigint"


def lots(spark, rows):
    return spark.createDataFrame([(D(d) if d else None, 1, "장미", "x", "상", None, None, None, a, q) for d, a, q in rows], LOTS_SCHEMA)


SALES = [("2024-01-04", 1000, 10), ("2024-01-04", 3000, 10), ("2024-01-04", 2000, 20),
         ("2024-01-05", 900, 4), ("2024-01-08", 500, 5), ("2024-01-15", 700, 7)]


def test_price_and_temperature_is_quantity_weighted(spark):
    weather = spark.createDataFrame([(D("2024-01-04"), -1.5), (D("2024-01-05"), None), (D("2024-01-06"), 0.3), (D("2024-01-15"), -4.0)],
                                    "date date, avg_temp double")
    got = {tuple(r) for r in marts.daily_price_and_temp(lots(spark, SALES), weather).collect()}
    assert got == {(D("2024-01-04"), -1.5, 150.0), (D("2024-01-05"), None, 225.0), (D("2024-01-15"), -4.0, 100.0)}


def test_zero_quantity_day_fails_the_mart(spark):
    weather = spark.createDataFrame([(D("2024-01-04"), 1.0)], "date date, avg_temp double")
    try:
        marts.daily_price_and_temp(lots(spark, [("2024-01-04", 10, 0)]), weather).collect()
    except Exception as exc:
        assert "quantity" in str(exc)
    else:
        raise AssertionError("a zero-quantity day must fail the job")


def test_price_and_events_keeps_both_sides(spark):
    events = spark.createDataFrame([
        (D("2024-01-04"), "졸업식", 100), (D("2024-01-05"), "졸업식", 99), (D("2024-01-06"), "기념일", 2),
        (D("2024-01-08"), None, 3), (D("2024-01-14"), "기념일", 1)], "event_date date, event_name string, event_count bigint")
    got = {tuple(r) for r in marts.daily_price_and_event_list(lots(spark, SALES), events).collect()}
    assert got == {
        (D("2024-01-04"), 4000, 10, "졸업식", 500), (D("2024-01-04"), 2000, 20, "졸업식", 500),
        (D("2024-01-05"), 900, 4, None, None), (D("2024-01-06"), None, None, "기념일", 10000),
        (D("2024-01-08"), 500, 5, None, None), (D("2024-01-15"), 700, 7, None, None)}


def school_events(spark):
    rows = [("20240207", "졸업식"), ("20240207", "제70회 졸업식"), ("20240207", "졸업식 예행연습"), ("20240229", "종업식 및 졸업식"),
            ("20240208", "종업식"), (None, "졸업식"), ("20240209", None), ("20240301", "졸업식")]
    return spark.createDataFrame([("2024-02", "J10", "7000001", ymd, name) for ymd, name in rows],
                                 "landed_month string, office_code string, school_code string, event_ymd string, event_name string")


def test_month_counts_are_dense_over_the_run_window(spark):
    got = {r.date: r.event_count for r in calendar.month_counts(school_events(spark), "2024-02-01").collect()}
    assert len(got) == 29
    assert got[D("2024-02-07")] == 3 and got[D("2024-02-29")] == 1
    assert sum(got.values()) == 4


def stored_counts(spark):
    return spark.createDataFrame([(D("2024-01-31"), 4), (D("2024-02-07"), 9), (D("2024-02-08"), 2)], "date date, event_count bigint")


def test_new_counts_win_even_with_zero(spark):
    got = {r.date: r.event_count for r in calendar.daily_graduation_counts(school_events(spark), stored_counts(spark), "2024-02-01").collect()}
    assert len(got) == 30
    assert got[D("2024-01-31")] == 4 and got[D("2024-02-07")] == 3 and got[D("2024-02-29")] == 1 and got[D("2024-02-08")] == 0


def test_stored_event_rows_win(spark):
    counts = calendar.daily_graduation_counts(school_events(spark), stored_counts(spark), "2024-02-01")
    stored = spark.createDataFrame([(D("2024-01-31"), "졸업식", 7), (D("2024-02-08"), "졸업식", 2), (D("2024-02-14"), "기념일", 1),
                                    (D("2024-02-29"), "기념일", 0)], "event_date date, event_name string, event_count bigint")
    got = {tuple(r) for r in calendar.event_list_update(counts, stored).collect()}
    assert got == {(D("2024-01-31"), "졸업식", 7), (D("2024-02-07"), "졸업식", 3), (D("2024-02-08"), "졸업식", 2),
                   (D("2024-02-14"), "기념일", 1), (D("2024-02-29"), "졸업식", 1)}


def test_rerunning_a_month_changes_nothing(spark, store_dir):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = {tuple(r) for r in calendar.run_event_list_update(spark, tables, store_dir).collect()}
    second = {tuple(r) for r in calendar.run_event_list_update(spark, tables, store_dir).collect()}
    assert first == second
    dates = [r.event_date for r in calendar.run_event_list_update(spark, tables, store_dir).select("event_date").collect()]
    assert len(dates) == len(set(dates))


def test_backfill_equals_month_by_month_runs(spark, store_dir):
    """The one-job catch-up equals running the monthly job for every landed month in order,
    each run reading the state the previous run wrote."""
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    events = spark.read.parquet(f"{tables}/school_events.parquet")
    months = sorted(r[0] for r in events.select("landed_month").distinct().collect())
    for month in months:
        monthly = calendar.run_event_list_update(spark, tables, store_dir, run_date=f"{month}-01")
    one_job = calendar.run_calendar_history_backfill(spark, tables, store_dir=store_dir + "-backfill")
    assert {tuple(r) for r in one_job.collect()} == {tuple(r) for r in monthly.collect()}
    final_counts = calendar.counts_state(spark, tables, store_dir + "-backfill")
    assert {tuple(r) for r in final_counts.collect()} == {tuple(r) for r in calendar.counts_state(spark, tables, store_dir).collect()}


def test_backfill_matches_replay_on_dirty_tables(spark):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    events = spark.read.parquet(f"{tables}/school_events.parquet")
    counts = calendar.stored_counts(spark.read.parquet(f"{tables}/graduation_counts.parquet"))
    stored = calendar.stored_event_list(spark.read.parquet(f"{tables}/event_list.parquet"))
    months = sorted(r[0] for r in events.select("landed_month").distinct().collect())[:3]
    subset = events.where(F.col("landed_month").isin(months))
    replay = calendar.replay_month_by_month(spark, subset, counts, stored)
    one_job = calendar.backfill(subset, counts, stored)
    assert {tuple(r) for r in one_job[1].collect()} == {tuple(r) for r in replay[1].collect()}
    assert {tuple(r) for r in one_job[0].collect()} == {tuple(r) for r in replay[0].collect()}


def test_monthly_refresh_runs_one_at_a_time(spark, store_dir):
    import os

    import pytest

    from petalcast.sinks import store

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lock = f"{store_dir}/_monthly_calendar_refresh.lock"
    with store.exclusive(spark, lock):
        with pytest.raises(store.AlreadyRunning):
            calendar.run_monthly_calendar_refresh(spark, tables, store_dir)
    result = calendar.run_monthly_calendar_refresh(spark, tables, store_dir)
    assert result.count() == result.select("event_date").distinct().count()
    assert not store.exists(spark, lock)


def test_event_parameters_reach_the_mart(spark, store_dir):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    default = marts.run_daily_price_and_event_list(spark, tables, store_dir).where("event_name IS NOT NULL").count()
    none_cut = marts.run_daily_price_and_event_list(spark, tables, store_dir, cutoff="2000-01-01").where("event_name IS NOT NULL").count()
    assert default > 0 and none_cut == 0


def test_zero_revenue_price_rules(spark):
    from petalcast.plans import sales

    df = lots(spark, [("2024-01-02", 0, 5), ("2024-01-02", 0, 3)])
    assert sales.daily_sales_totals(df).first().unit_price == 0.0  # only a zero quantity makes it NULL
    assert sales.weekday_price_profile(df).first().unit_price is None  # a price needs both sums non-zero
