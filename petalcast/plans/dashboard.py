"""The daily run behind the dashboard: new data in, then the marts built from what was landed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.plans import auction, calendar, marts, weather
from petalcast.session import new_run_dir, read_table
from petalcast.sources import weather as W

log = logging.getLogger(__name__)

COLUMNS = {"date": "date", "avg_temperature": "double", "avg_price_per_quantity": "double", "totAmt": "bigint",
           "totQty": "bigint", "event_name": "string", "modified_event_count": "bigint"}


def stack_marts(built: dict[str, DataFrame]) -> DataFrame:
    """All rows of the marts under each other, with NULL in the columns that a mart lacks."""
    out = None
    for name, df in built.items():
        df = df.withColumnRenamed("avg_temp", "avg_temperature")
        rows = df.select(F.lit(name).alias("mart"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()])
        out = rows if out is None else out.unionByName(rows)
    return out


def run_daily_dashboard_run(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the sales, weather and event stores up to date, then release the three marts built from them."""
    root = store_dir or new_run_dir(spark, "dashboard")
    sales = auction.run_auction_store_refresh(spark, tables_dir, root)
    history = weather.refreshed_history(read_table(spark, tables_dir, "weather_pages"), root)
    events = calendar.run_calendar_history_backfill(spark, tables_dir, root)
    built = marts.release_marts(marts.build_marts(sales, W.daily_avg_temp(history), events), root)
    for name, df in built.items():
        log.info("mart %s: %d rows", name, df.count())
    return stack_marts(built)
