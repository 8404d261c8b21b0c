"""Marts by table name: one release at a time, and jobs that read their inputs from the catalog."""

from petalcast.plans import marts
from petalcast.plans.published import dashboard_days, publish_marts
from tests.compare import data_dir, normalized

KINDS = {"daily_avg_temp": "date date, avg_temp double",
         "daily_price_and_temp": "date date, avg_temperature double, avg_price_per_quantity double",
         "daily_price_and_event_list": "date date, totAmt long, totQty long, event_name string, modified_event_count long"}


def release(spark, number):
    """Three made-up marts that all hold the release's number."""
    rows = {"daily_avg_temp": (None, float(number)), "daily_price_and_temp": (None, 0.0, float(number)),
            "daily_price_and_event_list": (None, number, 1, None, None)}
    return {name: spark.createDataFrame([row], KINDS[name]) for name, row in rows.items()}


def test_a_query_never_mixes_releases(spark, store_dir):
    both = "SELECT avg_temp, totAmt FROM default.daily_avg_temp, default.daily_price_and_event_list"
    publish_marts(release(spark, 1), store_dir)
    old = spark.sql(both)
    publish_marts(release(spark, 2), store_dir)
    assert [tuple(r) for r in old.collect()] == [(1.0, 1)]  # started before the release, finishes on the old one
    assert [tuple(r) for r in spark.sql(both).collect()] == [(2.0, 2)]
    assert {n: spark.table(n).schema.simpleString() for n in KINDS} == {n: df.schema.simpleString() for n, df in release(spark, 1).items()}


def test_days_count_sales_and_events_once(spark):
    sales = spark.sql("""SELECT * FROM VALUES (DATE '2024-01-01', 10L, 1L, 'b', 5L), (DATE '2024-01-01', 10L, 1L, 'a', NULL),
        (DATE '2024-01-01', 10L, 2L, 'b', 5L), (DATE '2024-01-01', 10L, 2L, 'a', NULL), (DATE '2024-01-01', NULL, 3L, 'b', 7L),
        (DATE '2024-01-02', NULL, 3L, NULL, NULL), (NULL, 1L, 1L, 'x', 1L) AS t(date, totAmt, totQty, event_name, modified_event_count)""")
    none = [spark.createDataFrame([], KINDS[name]) for name in ("daily_avg_temp", "daily_price_and_temp")]
    found = sorted(dashboard_days(*none, sales).collect())
    assert [(r.date.day, r.tot_amt, r.event_names, r.event_weight) for r in found] == [(1, 20, ["a", "b"], 12), (2, None, [], None)]


def test_a_mart_runs_from_table_names(spark, store_dir):
    tables = data_dir("sf0.001")
    for name in ("auction_lots", "weather_pages"):
        spark.sql(f"CREATE OR REPLACE VIEW default.{name} AS SELECT * FROM parquet.`{tables}/{name}.parquet`")
    assert normalized(marts.run_daily_price_and_temp(spark, "catalog:default", store_dir).collect()) == normalized(
        marts.run_daily_price_and_temp(spark, tables, store_dir).collect())
