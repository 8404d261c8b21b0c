"""Weather API pages -> daily station history.

A response is usable when its status is 200 and ``response.body.items.item`` is a JSON array.
Each item is a candidate for (station of the request, ``tm``); the item from the usable response
with the latest fetch time wins (ties: larger response id), so later re-fetches revise a day and
an older response can never overwrite a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.functions.bodies import whole_json
from petalcast.functions.dates import compact_date, inclusive_day_count, iso_date
from petalcast.functions.numbers import decimal_double

# Item keys of the daily weather API, in the order the API documents them.
WEATHER_KEYS = (
    "stnId", "stnNm", "tm", "avgTa", "minTa", "minTaHrmt", "maxTa", "maxTaHrmt", "sumRn",
    "avgWs", "avgRhm", "avgPa", "sumSsHr", "avgTca", "avgTs", "ddMes", "iscs",
)
# Keys that stay text in the typed table (names, clock times with leading zeros, phenomenon text).
WEATHER_TEXT_KEYS = ("stnNm", "minTaHrmt", "maxTaHrmt", "iscs")
WEATHER_NUMERIC_KEYS = tuple(k for k in WEATHER_KEYS if k not in WEATHER_TEXT_KEYS and k not in ("stnId", "tm"))

MART_STATION = 108

BODY_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("body", T.StructType([
            T.StructField("items", T.StructType([
                T.StructField("item", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
            ])),
        ])),
    ])),
])

RESPONSE_COLUMNS = (
    "response_id", "stn_id", "start_dt", "end_dt", "page_no", "num_of_rows", "status_code", "fetched_at",
)


def parse_responses(pages: DataFrame) -> DataFrame:
    """Per response: ``items`` (key->text maps) when usable, and the ``usable`` flag."""
    parsed = pages.select(*RESPONSE_COLUMNS,
                          whole_json("body", BODY_SCHEMA)["response"]["body"]["items"]["item"].alias("_items"))
    usable = (F.col("status_code") == 200) & F.col("_items").isNotNull()
    return parsed.select(*RESPONSE_COLUMNS, F.coalesce(usable, F.lit(False)).alias("usable"), F.when(usable, F.col("_items")).alias("items"))


def candidate_items(parsed: DataFrame) -> DataFrame:
    """Every item of every usable response, with its request's station and fetch order."""
    # ``items`` is NULL unless usable, so exploding it needs no filter on the parsed flag
    # explode_outer + a NOT NULL filter instead of explode: explode would make Spark infer a
    # size(items) > 0 filter and push it below the parse, re-parsing every body
    return parsed.select(
        "stn_id", "response_id", "fetched_at", F.explode_outer("items").alias("item"),
    ).where(F.col("item").isNotNull()).withColumn("tm", F.col("item")["tm"])


def latest_items(candidates: DataFrame) -> DataFrame:
    """Keep one item per (stn_id, tm): the one fetched last, ties to the larger response id."""
    w = Window.partitionBy("stn_id", "tm").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return candidates.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def item_keys(items: DataFrame) -> list[str]:
    """Columns of the history: the documented keys first, then any other key found, sorted.

    Only key names reach the driver.
    """
    found = {r[0] for r in items.select(F.explode(F.map_keys("item"))).distinct().collect()}
    return list(WEATHER_KEYS) + sorted(found - set(WEATHER_KEYS))


def weather_history(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The daily station history: ``stn_id`` plus one text column per item key, values exact."""
    kept = latest_items(candidate_items(parse_responses(pages)))
    keys = keys if keys is not None else item_keys(kept)
    return kept.select("stn_id", *[F.col("item")[k].alias(k) for k in keys])


def typed_weather(history: DataFrame) -> DataFrame:
    """Typed form of the history: dates, doubles for measurements, text kept where it is text."""
    cols = set(history.columns)

    def text(k):
        return F.col(k) if k in cols else F.lit(None).cast("string")

    return history.select(
        F.col("stn_id").cast("bigint").alias("stn_id"),
        iso_date(text("tm")).alias("tm"),
        text("stnNm").alias("stnNm"),
        decimal_double(text("avgTa")).alias("avgTa"),
        decimal_double(text("minTa")).alias("minTa"),
        text("minTaHrmt").alias("minTaHrmt"),
        decimal_double(text("maxTa")).alias("maxTa"),
        text("maxTaHrmt").alias("maxTaHrmt"),
        *[decimal_double(text(k)).alias(k) for k in ("sumRn", "avgWs", "avgRhm", "avgPa", "sumSsHr", "avgTca", "avgTs", "ddMes")],
        text("iscs").alias("iscs"),
    )


def daily_avg_temp(history: DataFrame, station: int = MART_STATION) -> DataFrame:
    """One row per weather day of the mart station: ``date`` and ``avg_temp`` (no aggregation)."""
    avg = F.col("avgTa") if "avgTa" in history.columns else F.lit(None).cast("string")
    return history.where(F.col("stn_id") == station).select(
        iso_date(F.col("tm")).alias("date"), decimal_double(avg).alias("avg_temp"),
    )


def item_key_inventory(pages: DataFrame) -> DataFrame:
    """Per key name over all items of usable responses (before removing repeated days)."""
    items = candidate_items(parse_responses(pages))
    kv = items.select("stn_id", F.explode("item").alias("key_name", "value"))
    return kv.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(F.col("value") == "", 1).otherwise(0)).cast("bigint").alias("empty_values"),
        F.countDistinct("stn_id").alias("stations"),
    )


def refetch_plan(pages: DataFrame) -> DataFrame:
    """Requests with no usable response, or whose usable responses hold no items."""
    parsed = parse_responses(pages)
    per_request = parsed.groupBy("stn_id", "start_dt", "end_dt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("usable"), F.size("items"))).alias("max_items"),
        F.max_by("status_code", F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    return per_request.where(F.coalesce(F.col("max_items"), F.lit(0)) == 0).select(
        "stn_id", "start_dt", "end_dt",
        inclusive_day_count(compact_date("start_dt"), compact_date("end_dt")).cast("int").alias("num_of_rows"),
        "attempts", F.col("last_status").cast("int").alias("last_status"),
    )
