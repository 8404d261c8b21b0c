"""The price and temperature mart kept current while both feeds arrive out of order.

Auction pages and weather responses have a stream each, with its own checkpoint.  When both have caught
up, the mart is built from what they maintain and released whole, so readers always see a finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalcast.functions.numbers import ratio
from petalcast.plans.marts import release_marts
from petalcast.session import new_run_dir
from petalcast.sources import weather as W
from petalcast.streaming import auction, weather


def live_price_and_temp(totals: DataFrame, avg_temp: DataFrame) -> DataFrame:
    """Unit price and temperature of every day that both feeds have."""
    price = totals.select("base_date", "run_id", ratio("tot_amt", "tot_qty").alias("avg_price_per_quantity"))
    return price.join(avg_temp, price["base_date"] == avg_temp["date"]).select(
        "date", "run_id", avg_temp["avg_temp"].alias("avg_temperature"), "avg_price_per_quantity")


def run_live_price_and_temp(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Read what has newly arrived from both feeds and release the mart again."""
    root = store_dir or new_run_dir(spark, "live-mart")
    auction.run_stream(spark, tables_dir, f"{root}/auction", "auction_catchup_pages")
    weather.run_stream(spark, tables_dir, f"{root}/weather")
    mart = live_price_and_temp(auction.totals_view(spark, f"{root}/auction"),
                               W.daily_avg_temp(weather.history_view(spark, f"{root}/weather")))
    return release_marts({"live_price_and_temp": mart}, root)["live_price_and_temp"]
