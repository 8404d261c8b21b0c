"""Gap-free date spines built inside Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when ``start > end``."""
    s = F.to_date(F.lit(str(start))) if not isinstance(start, Column) else start
    e = F.to_date(F.lit(str(end))) if not isinstance(end, Column) else end
    return spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day"))).otherwise(F.array())).alias(name)
    )


def spine_per_key(ranges: DataFrame, key: str, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per (key, day) from each key's ``start`` to ``end``; guarded against reversed ranges."""
    seq = F.when(F.col(start) <= F.col(end), F.sequence(F.col(start), F.col(end), F.expr("interval 1 day")))
    return ranges.select(key, F.explode(F.coalesce(seq, F.array())).alias(name))
