"""Commands that ask the live APIs for what the tables lack.

The address of an API is a parameter; its key comes from the environment variable ``PETALCAST_API_KEY``, so
it is in no command line, log or stored table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.plans import auction, auction_fetch, school_fetch, weather, weather_fetch
from petalcast.session import new_run_dir, read_table
from petalcast.sources import school as S
from petalcast.sources.http import HttpTransport, Paced, Transport
from petalcast.sources.weather_api import FORMAT, register_weather_api

KEY_VARIABLE = "PETALCAST_API_KEY"


def live_transport(spark: SparkSession, api: str, url: str, key_param: str, per_second: float) -> Transport:
    """Requests to ``url``, with at most ``per_second`` a second from all tasks."""
    transport = HttpTransport({api: url}, key_param=key_param, key=os.environ[KEY_VARIABLE])
    return Paced(transport, per_second, spark.sparkContext.defaultParallelism)


def run_fetch_live_auction(spark: SparkSession, tables_dir: str, store_dir: str | None = None, url: str = "", first_day=None,
                           last_day=None, key_param: str = "serviceKey", per_second: float = 5) -> DataFrame:
    """Fetch the auction days from ``first_day`` to ``last_day``, or else those that failed or were never fetched."""
    if first_day:
        end = last_day or dt.date.today() - dt.timedelta(days=1)
        days = spark.range(1).select(F.explode(F.sequence(F.lit(str(first_day)).cast("date"), F.lit(str(end)).cast("date"))).alias("date"))
    else:
        days = auction.run_auction_day_audit(spark, tables_dir).where("verdict IN ('failed', 'missing')")
    source = auction_fetch.api_source(live_transport(spark, "auction", url, key_param, per_second))
    return auction_fetch.fetch_auction_days(days.select(F.col("date").cast("string").alias("base_date")), source,
                                            store_dir or new_run_dir(spark, "auction"))


def run_fetch_live_weather(spark: SparkSession, tables_dir: str, store_dir: str | None = None, url: str = "",
                           key_param: str = "serviceKey", per_second: float = 5) -> DataFrame:
    """Send the weather requests again that no usable reply covers."""
    source = weather_fetch.api_source(live_transport(spark, "weather", url, key_param, per_second))
    return weather_fetch.fetch_weather_history(weather.run_weather_refetch_plan(spark, tables_dir), source,
                                               store_dir or new_run_dir(spark, "weather"))


def run_fetch_live_stations(spark: SparkSession, tables_dir: str, store_dir: str | None = None, stations="", first_day="",
                            last_day=None, url: str = "", key_param: str = "serviceKey", per_second: float = 5) -> DataFrame:
    """Fetch all days from ``first_day`` to ``last_day`` (yesterday by default) of the ``stations`` (numbers between
    commas), add them to the stored history and return it.  Months that failed are logged."""
    register_weather_api(spark, live_transport(spark, "weather", url, key_param, per_second))
    end = last_day or dt.date.today() - dt.timedelta(days=1)
    replies = spark.read.format(FORMAT).options(stations=str(stations), start=str(first_day), end=str(end)).load()
    return weather_fetch.add_replies(replies, store_dir or new_run_dir(spark, "weather"))


def run_fetch_live_schools(spark: SparkSession, tables_dir: str, store_dir: str | None = None, url: str = "", month=None,
                           key_param: str = "KEY", per_second: float = 5) -> DataFrame:
    """Fetch one month (``yyyy-MM``, by default this one) of every listed school's calendar."""
    month = month or dt.date.today().strftime("%Y-%m")
    source = school_fetch.api_source(live_transport(spark, "school", url, key_param, per_second))
    return school_fetch.fetch_school_calendars(S.fetch_plan_range(read_table(spark, tables_dir, "school_codes"), month, month), source,
                                               store_dir or new_run_dir(spark, "school"))
