"""Graduation counts and the event list folded forward as landed school months arrive.

Each micro-batch stores its raw calendar rows by month and recounts every month it touched in
full from all rows of that month seen so far.  The counts and the event list are then refolded
from the initial stored state over all month counts in month order (a cheap job over days), and
written as state versions keyed by the batch id, so a replayed batch rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from petalcast.plans import calendar as CAL
from petalcast.session import new_run_dir, read_table
from petalcast.sinks import store
from petalcast.sources import school as S
from petalcast.streaming import common as C

EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in S.LANDED_COLUMNS])
LIST_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("event_name", T.StringType()),
                            T.StructField("event_count", T.LongType())])


def fold_batch(batch: DataFrame, batch_id: int, root: str, initial_counts: DataFrame, initial_list: DataFrame) -> None:
    """foreachBatch handler: store raw rows, recount touched months and refold counts and event list
    from the initial state.
    """
    spark = batch.sparkSession
    C.write_batch_raw(batch, root, batch_id, "landed_month")
    raw = C.read_raw(spark, root, EVENT_SCHEMA, "landed_month", C.touched_keys(batch, "landed_month"))
    store.replace_partitions(CAL.month_window_counts(raw), f"{root}/month_counts", ["landed_month"])
    month_counts = spark.read.parquet(f"{root}/month_counts")
    counts, event_rows = CAL.fold_months(month_counts, initial_counts, initial_list)
    store.write_version(counts, f"{root}/state/graduation_counts", version=batch_id)
    store.write_version(event_rows.orderBy("event_date"), f"{root}/state/event_list", version=batch_id)


def list_view(spark: SparkSession, root: str) -> DataFrame:
    """The latest event-list state version."""
    latest = store.read_latest(spark, f"{root}/state/event_list")
    return latest if latest is not None else spark.createDataFrame([], LIST_SCHEMA)


def run_incremental_event_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the landed calendar rows of ``tables_dir`` into the counts and event list, and return the
    final list.
    """
    root = store_dir or new_run_dir(spark, "calendar-stream")
    initial_counts = CAL.stored_counts(read_table(spark, tables_dir, "graduation_counts"))
    initial_list = CAL.stored_event_list(read_table(spark, tables_dir, "event_list"))
    stream = C.read_table_stream(spark, tables_dir, "school_events", EVENT_SCHEMA)
    C.run_until_caught_up(stream, lambda df, bid: fold_batch(df, bid, root, initial_counts, initial_list),
                          f"{root}/checkpoint", "school_events")
    return list_view(spark, root)
