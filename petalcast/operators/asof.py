"""As-of join on daily keys.

Spark has no as-of join.  For date-keyed series it reduces to an equi-join: each reading is valid
from its own date up to the day before the next reading (the last one up to the latest left-side
date), the interval is exploded into days, and the left side joins on the day.  The exploded side
has one row per calendar day of the reading span, so it grows with the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, by: list[str] | None = None) -> DataFrame:
    """For each left row, the right row with the latest ``right_key`` on or before ``left_key``.

    Left rows with no such reading get NULLs.  ``by`` optionally names equality keys (e.g. station).
    """
    by = by or []
    r = right.groupBy(*by, right_key).agg(*[F.first(c).alias(c) for c in right.columns if c not in by and c != right_key])
    w = Window.partitionBy(*by).orderBy(right_key) if by else Window.orderBy(right_key)
    r = r.withColumn("_next", F.lead(right_key).over(w))
    if by:
        r = r.join(left.groupBy(*by).agg(F.max(left_key).alias("_last_left")), by, "left")
    else:  # a single scalar reaches the driver
        r = r.withColumn("_last_left", F.lit(left.agg(F.max(left_key)).first()[0]).cast("date"))
    until = F.coalesce(F.date_sub("_next", 1), F.greatest(F.col(right_key), F.coalesce("_last_left", F.col(right_key))))
    days = r.select("*", F.explode(F.sequence(F.col(right_key), until, F.expr("interval 1 day"))).alias("_day"))
    days = days.drop("_next", "_last_left")
    return left.join(days, [left[left_key] == days["_day"]] + [left[k] == days[k] for k in by], "left").drop("_day", *[days[k] for k in by])
