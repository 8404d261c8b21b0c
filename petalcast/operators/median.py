"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` with the exact ``median`` of the whole-number column ``value``; NULL keys and values are left out.

    Equal values are counted first.  Running counts over value ranges, each about 1.6% wide, then tell
    which range holds the middle, and only its values are sorted, so a hot group never sits in one task.
    """
    size = F.floor(F.log1p(F.abs(F.col(value).cast("double"))) * 64)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.when(F.col(value) < 0, -size).otherwise(size))
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("held")).withColumns({
        "before": F.sum("held").over(group.orderBy("range")) - F.col("held"), "total": F.sum("held").over(group)})
    # places of the two middle values, the same one when the count is odd
    ranges = ranges.withColumns({"low": F.floor((F.col("total") + 1) / 2), "high": F.floor((F.col("total") + 2) / 2)})
    middle = ranges.where("before < high AND before + held >= low").select(*keys, "range", "before", "low", "high")
    reached = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy(value))
    placed = counts.join(middle, [*keys, "range"]).withColumn("reached", reached)
    ends = [F.min(F.when(F.col("reached") >= F.col(end), F.col(value))) for end in ("low", "high")]
    return placed.groupBy(*keys).agg(((ends[0].cast("double") + ends[1].cast("double")) / 2).alias("median"))
