"""Plan shapes: filters and column pruning reach the scans, Python runs only where it must."""

import pytest
from pyspark.sql import functions as F

from petalcast.plans import calendar, marts, sales
from petalcast.sources import weather as W
from tests.compare import data_dir
from tests.jobs import job


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filters_and_prunes_columns(spark):
    lots, history = marts.load_inputs(spark, data_dir("sf0.001"))
    text = plan(marts.daily_price_and_temp(lots, W.daily_avg_temp(history)))
    assert "EqualTo(stn_id,108)" in text
    assert "ReadSchema: struct<saleDate:date,totAmt:bigint,totQty:bigint>" in text
    assert "IsNotNull(saleDate)" in text
    assert "PythonEval" not in text and "ArrowEval" not in text


def test_name_normaliser_runs_on_distinct_names_only(spark):
    lots = spark.read.parquet(f"{data_dir('sf0.001')}/auction_lots.parquet")
    text = plan(sales.variety_first_seen(lots))
    assert "ArrowEvalPython" in text
    # the Python step sits above an aggregate over the distinct names, not on the raw rows
    python_part = text[text.index("ArrowEvalPython"):]
    assert "HashAggregate" in python_part


def test_landed_month_reads_prune_partitions(spark, store_dir):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/school_events.parquet")
    events.write.partitionBy("landed_month").parquet(f"{store_dir}/landed")
    landed = spark.read.parquet(f"{store_dir}/landed")
    text = plan(calendar.month_counts(landed, "2023-02-01"))
    assert "PartitionFilters: [isnotnull(landed_month" in text and "(landed_month" in text and "= 2023-02)" in text


def test_joins_are_never_cartesian(spark):
    for name in ("daily_price_and_event_list", "event_window_price_effect", "asof_temperature_join", "calendar_history_backfill"):
        text = plan(job(name)(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_lot_report_deals_records_out_before_it_holds_them(spark):
    from petalcast.plans.sales import LOT_COLUMNS, duplicate_lot_report

    lots = spark.range(100).select(*[F.col("id").alias(c) for c in LOT_COLUMNS])
    plan = duplicate_lot_report(lots)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
