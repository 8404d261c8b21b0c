"""School-calendar months landed continuously from arriving XML responses.

Each micro-batch stores its raw responses by month, then re-decides, for every month it touched,
which complete fetch is current for each school (the one fetched last).  Each touched month lands
anew with the rows of its current fetches, and the landed view keeps only rows of the fetches
the latest decisions name, so a month is restated in full when a
newer complete fetch arrives, and a fetch counts only once all its pages are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.session import new_run_dir, spread
from petalcast.sinks import store
from petalcast.sources import school as S
from petalcast.streaming import common as C

PAGE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("office_code", T.StringType()), T.StructField("school_code", T.StringType()),
    T.StructField("from_ymd", T.StringType()), T.StructField("to_ymd", T.StringType()),
    T.StructField("p_index", T.IntegerType()), T.StructField("p_size", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
ROW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in S.LANDED_COLUMNS])
SCHOOL_KEY = ["month6", "office_code", "school_code"]


def land_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """foreachBatch handler: store raw pages, re-decide the current fetch per school in touched months,
    land their rows.
    """
    spark = batch.sparkSession
    batch = batch.withColumn("month6", F.substring("from_ymd", 1, 6))
    C.write_batch_raw(batch, root, batch_id, "month6")
    months = C.touched_keys(batch, "month6")
    touched = spark.createDataFrame([(m,) for m in months], "month6 string")
    raw = C.read_raw(spark, root, PAGE_SCHEMA, "month6", months)
    parsed = S.parse_pages(spread(raw))
    fetches = S.kept_fetches(parsed)
    current = S.latest_complete(fetches)
    rows = parsed.join(current.select("fetch_id"), "fetch_id", "left_semi").select(
        "fetch_id", F.substring("from_ymd", 1, 6).alias("month6"), F.explode_outer(F.when(F.col("good"), F.col("rows"))).alias("r")).where(F.col("r").isNotNull())
    landed = rows.select("month6", "fetch_id", *[F.col("r")[tag].alias(col) for tag, col in S.SCHOOL_TAGS])
    # each touched month lands whole beside its earlier state; the decisions written last switch to it
    landed = landed.withColumn("_batch", F.lit(batch_id).cast("bigint"))
    store.replace_partitions(landed, f"{root}/landed", ["month6", "_batch"])
    decisions = (fetches.select(*SCHOOL_KEY).distinct().join(touched, "month6", "left_semi")
                 .join(current, SCHOOL_KEY, "left"))
    C.write_decisions(decisions, root, batch_id, SCHOOL_KEY)


def landed_view(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every school-month's current complete fetch."""
    if not store.exists(spark, f"{root}/landed") or not store.exists(spark, f"{root}/decisions"):
        return spark.createDataFrame([], ROW_SCHEMA)
    current = C.latest_decisions(spark, root, SCHOOL_KEY).where(F.col("fetch_id").isNotNull())
    schema = T.StructType([T.StructField(c, T.StringType()) for c in S.EVENT_COLUMNS]
                          + [T.StructField("month6", T.StringType()), T.StructField("fetch_id", T.LongType()),
                             T.StructField("_batch", T.LongType())])
    landed = spark.read.schema(schema).parquet(f"{root}/landed")
    kept = landed.join(current.select("month6", "fetch_id", F.col("batch_id").cast("bigint").alias("_batch")),
                       ["month6", "fetch_id", "_batch"], "left_semi")
    month = F.concat_ws("-", F.substring("month6", 1, 4), F.substring("month6", 5, 2))
    return kept.select(month.alias("landed_month"), *S.EVENT_COLUMNS)


def run_school_page_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the school-calendar responses of ``tables_dir`` and return the landed rows."""
    root = store_dir or new_run_dir(spark, "school-stream")
    stream = C.read_table_stream(spark, tables_dir, "school_schedule_pages", PAGE_SCHEMA)
    C.run_until_caught_up(stream, lambda df, bid: land_batch(df, bid, root), f"{root}/checkpoint", "school_pages")
    return landed_view(spark, root)
