"""Dashboard marts as named tables of the catalog, and the dashboard's own data set read from them.

All marts of a release lie under one view, ``released_marts``.  Publishing points that view to the new
release in one step of the catalog; each mart's name is a fixed view on it.  A query therefore reads all of
its marts from the same release, the old one or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.plans.dashboard import stack_marts
from petalcast.plans.marts import build_marts, load_inputs, typed_events
from petalcast.session import new_run_dir
from petalcast.sinks import store
from petalcast.sources import weather as W


def publish_marts(marts: dict[str, DataFrame], root: str, database: str = "default") -> None:
    """Write ``marts`` as one release below ``root`` and make it the one that ``<database>.<mart>`` shows."""
    spark = next(iter(marts.values())).sparkSession
    release = store.write_version(stack_marts(marts), f"{root}/published_marts")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.released_marts AS SELECT * FROM parquet.`{release}`")
    for name, df in marts.items():
        columns = ", ".join(f"avg_temperature AS {c}" if c == "avg_temp" else c for c in df.columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT {columns} FROM `{database}`.released_marts WHERE mart = '{name}'")


def dashboard_days(temperatures: DataFrame, prices: DataFrame, sales_and_events: DataFrame) -> DataFrame:
    """One row per day with temperature, unit price, revenue and events.

    The third mart repeats a day's sales for each event and its events for each quantity; here both count once.
    """
    rows = sales_and_events.where("date IS NOT NULL")
    sales = rows.select("date", "totQty", "totAmt").distinct().groupBy("date").agg(F.sum("totAmt").alias("tot_amt"))
    events = rows.select("date", "event_name", "modified_event_count").distinct().groupBy("date").agg(
        F.sort_array(F.collect_set("event_name")).alias("event_names"), F.sum("modified_event_count").alias("event_weight"))
    days = temperatures.where("date IS NOT NULL").select("date", F.col("avg_temp").alias("avg_temperature")).join(
        prices.where("date IS NOT NULL").select("date", "avg_price_per_quantity"), "date", "full").join(
        sales.join(events, "date"), "date", "full")
    return days.select("date", "avg_temperature", "avg_price_per_quantity", "tot_amt",
                       F.coalesce("event_names", F.array().cast("array<string>")).alias("event_names"), "event_weight")


def run_dashboard_days(spark: SparkSession, tables_dir: str, store_dir: str | None = None, database: str = "default") -> DataFrame:
    """Publish the three marts and read the dashboard's days from them by name."""
    lots, history = load_inputs(spark, tables_dir)
    publish_marts(build_marts(lots, W.daily_avg_temp(history), typed_events(spark, tables_dir, budget=10)),
                  store_dir or new_run_dir(spark, "published"), database)
    return dashboard_days(*(spark.table(f"`{database}`.{name}") for name in ("daily_avg_temp", "daily_price_and_temp", "daily_price_and_event_list")))
