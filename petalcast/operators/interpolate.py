"""Linear gap filling over a daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def linear_fill(known: DataFrame, date_col: str, value_col: str, keys: list[str] | None = None) -> DataFrame:
    """Every day from the first to the last known day per key; missing days get the straight-line
    value between the nearest known days before and after, weighted by distance in days.

    Each known day carries its next known day; the gap between them is exploded, so the work is
    a window over known rows plus one explode, with no self-join.
    """
    keys = keys or []
    k = known.select(*keys, F.col(date_col).alias("_d"), F.col(value_col).alias("_v"))
    k = k.groupBy(*keys, "_d").agg(F.avg("_v").alias("_v"))  # one reading per day
    w = Window.partitionBy(*keys).orderBy("_d") if keys else Window.orderBy("_d")
    nxt = k.withColumn("_nd", F.lead("_d").over(w)).withColumn("_nv", F.lead("_v").over(w))
    gap_days = F.when(F.col("_nd").isNull(), F.array(F.col("_d"))).otherwise(
        F.sequence(F.col("_d"), F.date_sub(F.col("_nd"), 1), F.expr("interval 1 day")))
    out = nxt.select(*keys, "_d", "_v", "_nd", "_nv", F.explode(gap_days).alias(date_col))
    span = F.datediff("_nd", "_d").cast("double")
    step = F.datediff(F.col(date_col), "_d").cast("double")
    filled = F.col(date_col) != F.col("_d")
    value = F.when(~filled, F.col("_v")).otherwise(F.col("_v") + (F.col("_nv") - F.col("_v")) * step / span)
    return out.select(*keys, date_col, value.alias(value_col), filled.alias("filled"))
