"""Jobs on tables of several files, run again, out of order, or after an interruption."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from petalcast.operators.changes import replies_of_changed, reply_digests
from petalcast.plans import auction, dashboard, marts, models, sales
from petalcast.sinks import store
from petalcast.sources import auction as A
from petalcast.streaming import auction as auction_stream
from petalcast.streaming import calendar as calendar_stream
from petalcast.streaming import school as school_stream
from petalcast.streaming import weather as weather_stream
from tests.compare import data_dir, normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def tables_of_parts(spark, *names):
    """The named tables with each stored as a folder of four part files."""
    out = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    for name in names:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(4).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job, tables", [
    (auction_stream.run_auction_page_stream, ["auction_pages"]),
    (auction_stream.run_daily_sales_stream, ["auction_pages"]),
    (weather_stream.run_weather_page_stream, ["weather_pages"]),
    (school_stream.run_school_page_stream, ["school_schedule_pages"]),
    (calendar_stream.run_incremental_event_refresh, ["school_events", "graduation_counts", "event_list"]),
])
def test_streams_read_one_file_and_a_folder_of_files_alike(spark, job, tables):
    one = rows(job(spark, data_dir("sf0.001"), tempfile.mkdtemp(dir="/tmp")))
    assert one and one == rows(job(spark, tables_of_parts(spark, *tables), tempfile.mkdtemp(dir="/tmp")))


def test_interrupted_seed_of_the_sales_store_starts_over(spark, store_dir):
    tables = data_dir("sf0.001")
    expected = rows(auction.run_auction_store_refresh(spark, tables))
    # what a seed that was stopped after one day leaves behind
    lots = spark.read.parquet(f"{tables}/auction_lots.parquet").where("saleDate = '2022-01-03'")
    store.replace_partitions(lots.withColumn("_part", F.col("saleDate").cast("string")), f"{store_dir}/sales_store", ["_part"])
    assert rows(auction.run_auction_store_refresh(spark, tables, store_dir)) == expected


def test_published_records_with_many_problems_leave_the_store_alone(spark, store_dir):
    with pytest.raises(ValueError):
        auction.run_auction_store_refresh(spark, data_dir("sf0.001"), store_dir, max_issue_share=-1)
    left = spark.read.parquet(f"{store_dir}/sales_store").select(*A.LOT_COLUMNS)
    assert rows(left) == rows(spark.read.parquet(f"{data_dir('sf0.001')}/auction_lots.parquet").select(*A.LOT_COLUMNS))


def fetch_run(run_id, day, hour, item):
    """Made-up replies of one complete run with one item, or of a failed one."""
    body = lambda items: json.dumps({"response": {"items": items}})
    return [(run_id * 10 + c, run_id, day, c, 1, 5, 200 if item else 500, f"2024-03-0{hour} 01:00:00",
             body([{"pumName": item, "totAmt": "5", "totQty": "1"}] if c == 1 else []) if item else None) for c in range(1, 5)]


def pages(spark, data):
    df = spark.createDataFrame(data, "response_id long, run_id long, base_date string, flower_gubn int, current_page int, "
                               "count_per_page int, status_code int, fetched_at string, body string")
    return df.withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_newest_run_of_a_day_wins_in_any_order_of_ingest(spark, store_dir):
    assert auction.ingest_auction_frame(pages(spark, fetch_run(1, "2024-03-01", 1, None)), store_dir).count() == 0
    for run_id, hour, item in ((3, 5, "new"), (2, 2, "old")):
        landed = auction.ingest_auction_frame(pages(spark, fetch_run(run_id, "2024-03-01", hour, item)), store_dir)
        assert [r.pumName for r in landed.collect()] == ["new"]


def test_ingest_reads_only_the_days_that_arrived(spark, store_dir):
    for day in ("2024-03-01", "2024-03-02"):
        kept = auction.land_raw_pages(pages(spark, fetch_run(1, day, 1, "x")), store_dir)
        assert {r.base_date for r in kept.collect()} == {day} and kept.count() == 4


def test_only_whole_json_replies_count(spark):
    good = json.dumps({"response": {"items": []}})
    bodies = [good, good.replace('"', "'"), good + " oops", good + good, good[:-2]]
    replies = [(i, 1, "2024-03-01", 1, 1, 5, 200, "2024-03-01 01:00:00", b) for i, b in enumerate(bodies)]
    assert {r.response_id for r in A.parse_pages(pages(spark, replies)).where("ok").collect()} == {0}


def test_sample_does_not_depend_on_how_files_are_split(spark):
    path = f"{data_dir('sf0.01')}/auction_lots.parquet"
    one = rows(sales.stratified_lot_sample(spark.read.parquet(path), 0.1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert one == rows(sales.stratified_lot_sample(spark.read.parquet(path), 0.1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_daily_run_carries_new_auction_days_to_the_marts(spark, store_dir):
    tables = data_dir("sf0.001")
    first = rows(dashboard.run_daily_dashboard_run(spark, tables, store_dir))
    assert first == rows(dashboard.run_daily_dashboard_run(spark, tables, store_dir))
    sold = auction.run_auction_store_refresh(spark, tables)
    mart = marts.read_released_mart(spark, store_dir, "daily_price_and_event_list")
    assert mart.agg(F.sum("totAmt")).first()[0] >= sold.agg(F.sum("totAmt")).first()[0]
    marts.run_daily_avg_temp(spark, tables, store_dir)
    assert marts.read_released_mart(spark, store_dir, "daily_avg_temp") is not None
    assert marts.read_released_mart(spark, store_dir, "daily_price_and_temp") is not None


def test_forecast_knows_events_of_the_days_ahead(spark):
    lots, temperature, events = models._inputs(spark, data_dir("sf0.001"))
    last = lots.agg(F.max("saleDate")).first()[0]
    ahead = spark.createDataFrame([(last, "feast", 3)], "event_date date, event_name string, event_count long").withColumn(
        "event_date", F.date_add("event_date", 2))
    weights = [r.event_weight for r in models.price_forecast(lots, temperature, events.unionByName(ahead)).orderBy("date").collect()]
    assert weights[1] > 0


def test_day_audit_verdicts(spark):
    lots = spark.createDataFrame([("2022-01-03",), ("2022-01-03",), (None,)], "saleDate string").select(F.to_date("saleDate").alias("saleDate"))
    status = spark.createDataFrame([("2022-01-04", "published"), ("2022-01-05", "empty"), ("2022-01-06", "failed"), ("2022-01-08", "empty")],
                                   "base_date string, status string").withColumn("base_date", F.to_date("base_date"))
    holidays = spark.createDataFrame([("2022-01-01", "x"), ("2022-01-01", None)], "date string, name string").withColumn("date", F.to_date("date"))
    audit = auction.auction_day_audit(lots, status, holidays).orderBy("date").collect()
    assert [r.verdict for r in audit] == ["closed", "closed", "landed", "unlanded", "no_auction", "failed", "missing", "no_auction"]
    assert audit[2].lots == 2


def test_refresh_parses_only_days_with_new_replies(spark, store_dir):
    replies = spark.read.parquet(f"{data_dir('sf0.001')}/auction_pages.parquet")
    days = sorted(r[0] for r in replies.select("base_date").distinct().collect())[-4:]
    replies = replies.where(F.col("base_date").isin(days))
    lots = spark.read.parquet(f"{data_dir('sf0.001')}/auction_lots.parquet").where("saleDate IS NULL OR saleDate >= '2024-01-01'").limit(20)
    earlier, later, root = f"{store_dir}/earlier", f"{store_dir}/later", f"{store_dir}/sales"
    for folder, known in ((earlier, replies.where(F.col("base_date") != days[-1])), (later, replies)):
        lots.write.parquet(f"{folder}/auction_lots.parquet")
        known.write.parquet(f"{folder}/auction_pages.parquet")
    auction.run_auction_store_refresh(spark, earlier, root)

    def fresh():
        days = reply_digests(replies, "base_date", A.PAGE_COLUMNS)
        return replies_of_changed(replies, days, store.read_latest(spark, f"{root}/refreshed_days"), "base_date")

    assert [r[0] for r in fresh().select("base_date").distinct().collect()] == [days[-1]]
    assert rows(auction.run_auction_store_refresh(spark, later, root)) == rows(auction.run_auction_store_refresh(spark, later))
    assert fresh().count() == 0
    before = rows(spark.read.parquet(f"{root}/sales_store").select(*A.LOT_COLUMNS))
    assert rows(auction.run_auction_store_refresh(spark, later, root)) == before
