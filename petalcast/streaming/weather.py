"""Weather history kept current from arriving responses.

The history is state by month: per station and day, the item of the response fetched last.  Each micro-batch
parses its own responses only, merges their items into the months that they touch, writes these months beside
their earlier state and last records which is now current.  An older response arriving late never overwrites
a newer one, and the result does not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.session import new_run_dir, spread, stored
from petalcast.sinks import store
from petalcast.sources import weather as W
from petalcast.streaming import common as C

PAGE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("stn_id", T.LongType()),
    T.StructField("start_dt", T.StringType()), T.StructField("end_dt", T.StringType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("num_of_rows", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


STATE_SCHEMA = "stn_id long, response_id long, fetched_at timestamp, item map<string,string>, tm string"


def month_of(tm: Column) -> Column:
    """Month of an item's day; all items without a proper one share one month."""
    return F.when(tm.rlike("^[0-9]{4}-[0-9]{2}-"), F.substring(tm, 1, 7)).otherwise("none")


def read_state(spark: SparkSession, root: str, below: int | None = None, months: DataFrame | None = None) -> DataFrame:
    """The newest item of each station and day, of the batches before ``below`` and the ``months`` given, or all."""
    parts = []
    if store.exists(spark, f"{root}/decisions"):
        current = C.latest_decisions(spark, root, ["month"], before=below, below=below)
        if months is not None:
            current = current.join(months, "month", "left_semi")
        parts = [f"{root}/state/month={r.month}/batch_id={r.batch_id}" for r in current.collect()]  # one row per calendar month
    return spark.read.schema(STATE_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], STATE_SCHEMA)


def update_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """foreachBatch handler: merge the batch's items into the months they touch."""
    spark = batch.sparkSession
    items = W.candidate_items(W.parse_responses(spread(batch))).select("stn_id", "response_id", "fetched_at", "item", "tm")
    items = stored(W.latest_items(items), "weather-items")
    months = items.select(month_of(F.col("tm")).alias("month")).distinct()
    merged = W.latest_items(items.unionByName(read_state(spark, root, batch_id, months)))
    merged = merged.withColumns({"month": month_of(F.col("tm")), "batch_id": F.lit(batch_id).cast("bigint")})
    store.replace_partitions(merged, f"{root}/state", ["month", "batch_id"])
    C.write_decisions(months.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, batch_id, ["month"])


def history_view(spark: SparkSession, root: str) -> DataFrame:
    """The maintained weather history."""
    return read_state(spark, root).select("stn_id", *[F.col("item")[k].alias(k) for k in W.WEATHER_KEYS])


def run_stream(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Process every weather response available in ``tables_dir``, checkpointed under ``root``."""
    stream = C.read_table_stream(spark, tables_dir, "weather_pages", PAGE_SCHEMA)
    C.run_until_caught_up(stream, lambda df, bid: update_batch(df, bid, root), f"{root}/checkpoint", "weather_pages")


def run_weather_page_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the recorded weather responses of ``tables_dir`` and return the maintained history."""
    root = store_dir or new_run_dir(spark, "weather-stream")
    run_stream(spark, tables_dir, root)
    return history_view(spark, root)
