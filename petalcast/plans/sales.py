"""Auction sales analytics over the landed auction records.

All price figures are quantity-weighted: revenue sum over quantity sum, each sum over its own
non-NULL values, never a mean of row prices.  Repeated rows count each time (rows are a bag).
Aggregations run with map-side partial aggregation, which also absorbs hot items and busy days;
windows only ever run over already aggregated (item, day) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalcast.functions.dates import month_key
from petalcast.functions.numbers import ratio, ratio_of_nonzero
from petalcast.functions.text import normalize_name
from petalcast.operators.median import exact_medians
from petalcast.session import read_table
from petalcast.sources.auction import LOT_COLUMNS

TOP_GRADE = "특"  # top grade
LOW_GRADE = "하"  # bottom grade


def lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed auction records of ``tables_dir``."""
    return read_table(spark, tables_dir, "auction_lots")


def dated(df: DataFrame) -> DataFrame:
    """Rows with a sale day."""
    return df.where(F.col("saleDate").isNotNull())


def _sums():
    return [
        F.count(F.lit(1)).alias("lots"),
        F.sum("totAmt").alias("tot_amt"),
        F.sum("totQty").alias("tot_qty"),
    ]


def daily_sales_totals(df: DataFrame) -> DataFrame:
    """Per sale day: rows, revenue, quantity and weighted unit price."""
    out = dated(df).groupBy(F.col("saleDate").alias("sale_date")).agg(*_sums())
    return out.withColumn("unit_price", ratio("tot_amt", "tot_qty"))


def daily_price_by_category(df: DataFrame) -> DataFrame:
    """Per sale day and category: rows, revenue, quantity and weighted unit price."""
    out = dated(df).groupBy(F.col("saleDate").alias("sale_date"), F.col("flowerGubn").alias("flower_gubn")).agg(*_sums())
    return out.withColumn("unit_price", ratio("tot_amt", "tot_qty"))


def daily_price_by_item(df: DataFrame) -> DataFrame:
    """Per sale day and item: rows, revenue, quantity and weighted unit price."""
    out = dated(df).groupBy(F.col("saleDate").alias("sale_date"), F.col("pumName").alias("pum_name")).agg(*_sums())
    return out.withColumn("unit_price", ratio("tot_amt", "tot_qty"))


def sales_rollup(df: DataFrame) -> DataFrame:
    """Totals by (year, month, category) with month, year and grand-total subtotals."""
    base = dated(df).select(
        F.year("saleDate").alias("year"), F.month("saleDate").alias("month"),
        F.col("flowerGubn").alias("flower_gubn"), "totAmt", "totQty",
    )
    rolled = base.rollup("year", "month", "flower_gubn").agg(*_sums(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "year").otherwise("all"))
    return rolled.select(level.alias("level"), "year", "month", "flower_gubn", "lots", "tot_amt", "tot_qty")


def category_pivot(df: DataFrame) -> DataFrame:
    """Revenue of each category as its own column, 0 when the day has no row of it."""
    g = F.col("flowerGubn")
    cols = []
    for k in (1, 2, 3, 4):
        has = F.count(F.when(g == k, F.lit(1)))
        cols.append(F.when(has == 0, F.lit(0).cast("bigint")).otherwise(F.sum(F.when(g == k, F.col("totAmt")))).alias(f"amt_{k}"))
    return dated(df).groupBy(F.col("saleDate").alias("sale_date")).agg(*cols, F.sum("totAmt").alias("amt_total"))


def weekday_price_profile(df: DataFrame) -> DataFrame:
    """Per weekday (1 Monday to 7 Sunday) and category: rows, sale days and weighted unit price."""
    out = dated(df).groupBy((F.weekday("saleDate") + 1).alias("weekday"), F.col("flowerGubn").alias("flower_gubn")).agg(
        F.count(F.lit(1)).alias("lots"), F.countDistinct("saleDate").alias("sale_days"),
        F.sum("totAmt").alias("_amt"), F.sum("totQty").alias("_qty"),
    )
    return out.select("weekday", "flower_gubn", "lots", "sale_days", ratio_of_nonzero("_amt", "_qty").alias("unit_price"))


def top_items_monthly(df: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the ``k`` items with the highest revenue and their share of the month."""
    per_item = dated(df).groupBy(month_key("saleDate").alias("month"), F.col("pumName").alias("pum_name")).agg(
        F.sum("totAmt").alias("revenue"))
    by_month = Window.partitionBy("month")
    ranked = per_item.withColumn(
        "rank", F.row_number().over(by_month.orderBy(F.col("revenue").desc_nulls_last(), F.col("pum_name").asc()))
    ).withColumn("_total", F.sum("revenue").over(by_month))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "pum_name", "revenue", ratio("revenue", "_total").alias("share"))


def item_price_change(df: DataFrame) -> DataFrame:
    """Per item and sale day: unit price, the previous sale day's price and the relative change."""
    daily = daily_price_by_item(df)
    w = Window.partitionBy("pum_name").orderBy("sale_date")
    out = daily.select(
        "pum_name", "sale_date", "unit_price",
        F.lag("sale_date").over(w).alias("prev_date"), F.lag("unit_price").over(w).alias("prev_price"),
    )
    return out.withColumn("change", ratio("unit_price", "prev_price") - F.lit(1.0))


def item_price_moving_average(df: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day weighted unit price per item and sale day."""
    daily = dated(df).groupBy(F.col("pumName").alias("pum_name"), F.col("saleDate").alias("sale_date")).agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    w = Window.partitionBy("pum_name").orderBy(F.unix_date("sale_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "pum_name", "sale_date",
        F.count(F.lit(1)).over(w).alias("days_in_window"),
        ratio_of_nonzero(F.sum("amt").over(w), F.sum("qty").over(w)).alias("ma7_price"),
    )


def price_volatility_by_item(df: DataFrame) -> DataFrame:
    """Per item and month: days with a price, mean, sample standard deviation and coefficient of
    variation of the daily price.
    """
    daily = daily_price_by_item(df).where(F.col("unit_price").isNotNull())
    out = daily.groupBy("pum_name", month_key("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("unit_price").alias("mean_price"),
        F.stddev_samp("unit_price").alias("stddev_price"))
    return out.withColumn("stddev_price", F.when(F.col("days") >= 2, F.col("stddev_price"))).withColumn(
        "cv", ratio("stddev_price", "mean_price"))


def _grade_price(amt, qty):
    return ratio_of_nonzero(amt, qty)


def grade_price_spread(df: DataFrame) -> DataFrame:
    """Per sale day and item with both grades sold: top-grade and bottom-grade unit price and their ratio."""
    lv = F.col("lvNm")
    out = dated(df).groupBy(F.col("saleDate").alias("sale_date"), F.col("pumName").alias("pum_name")).agg(
        F.sum(F.when(lv == TOP_GRADE, F.col("totAmt"))).alias("ta"), F.sum(F.when(lv == TOP_GRADE, F.col("totQty"))).alias("tq"),
        F.sum(F.when(lv == LOW_GRADE, F.col("totAmt"))).alias("la"), F.sum(F.when(lv == LOW_GRADE, F.col("totQty"))).alias("lq"),
    )
    priced = out.select("sale_date", "pum_name", _grade_price(F.col("ta"), F.col("tq")).alias("top_price"),
                        _grade_price(F.col("la"), F.col("lq")).alias("low_price"))
    return priced.where(F.col("top_price").isNotNull() & F.col("low_price").isNotNull()).withColumn(
        "spread", ratio("top_price", "low_price"))


def variety_first_seen(df: DataFrame) -> DataFrame:
    """First and last sale day per (item, normalised variety name).

    Rows are first reduced to (item, variety, day) counts; only the distinct raw variety names go
    through the Unicode normaliser, and the mapping is joined back.
    """
    base = dated(df).where(F.col("goodName").isNotNull())
    per_day = base.groupBy("pumName", "goodName", "saleDate").agg(F.count(F.lit(1)).alias("n"))
    names = base.select("goodName").distinct().select("goodName", normalize_name("goodName").alias("variety"))
    joined = per_day.join(names, "goodName")
    return joined.groupBy(F.col("pumName").alias("pum_name"), "variety").agg(
        F.min("saleDate").alias("first_date"), F.max("saleDate").alias("last_date"),
        F.countDistinct("saleDate").alias("sale_days"), F.sum("n").alias("lots"))


def auction_hot_item_skew(df: DataFrame) -> DataFrame:
    """Per day, the share of rows and revenue of the item with the most rows (ties: smallest name)."""
    per_item = dated(df).groupBy("saleDate", "pumName").agg(F.count(F.lit(1)).alias("n"), F.sum("totAmt").alias("amt"))
    per_day = per_item.groupBy(F.col("saleDate").alias("sale_date")).agg(
        F.sum("n").alias("lots"), F.sum("amt").alias("day_amt"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("pumName").alias("name"), F.col("amt").alias("amt"))).alias("top"),
    )
    return per_day.select(
        "sale_date", "lots", F.col("top.name").alias("top_item"),
        ratio(-F.col("top.neg_n"), "lots").alias("top_share"),
        F.when(F.col("day_amt") != 0, ratio(F.coalesce(F.col("top.amt"), F.lit(0)), "day_amt")).alias("top_amt_share"),
    )


def duplicate_lot_report(df: DataFrame) -> DataFrame:
    """Records landed more than once in identical form (NULLs equal), with their number of copies.

    Hardly any record has copies to combine before the shuffle, so records are dealt out first and each task
    holds those of one partition instead of all different ones of its input file.
    """
    return df.repartition(*LOT_COLUMNS).groupBy(*LOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def price_outlier_lots(df: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows priced above ``factor`` times the exact median bundle price of their item and month."""
    base = dated(df).where(F.col("avgAmt").isNotNull()).withColumn("_month", month_key("saleDate"))
    medians = exact_medians(base, ["pumName", "_month"], "avgAmt").withColumnRenamed("median", "median_amt")
    joined = base.join(medians, ["pumName", "_month"])
    return joined.where(F.col("avgAmt") > F.lit(factor) * F.col("median_amt")).select(
        "saleDate", "pumName", "goodName", "lvNm", "avgAmt", "totQty", "median_amt",
        ratio("avgAmt", "median_amt").alias("ratio"))


def sales_gap_days(df: DataFrame) -> DataFrame:
    """Days between the first and last sale day with no landed record."""
    span = dated(df).agg(F.min("saleDate").alias("lo"), F.max("saleDate").alias("hi"))
    days = span.select(F.explode(F.when(F.col("lo").isNotNull(), F.sequence("lo", "hi", F.expr("interval 1 day")))
                                 .otherwise(F.array())).alias("date"))
    present = dated(df).select(F.col("saleDate").alias("date")).distinct()
    return days.join(present, "date", "left_anti").select("date", (F.weekday("date") + 1).alias("weekday"))


def approx_distinct_varieties(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact row count and HyperLogLog++ distinct (item, variety) pairs."""
    base = dated(df).where(F.col("goodName").isNotNull())
    return base.groupBy(month_key("saleDate").alias("month")).agg(
        F.count(F.lit(1)).alias("lots"),
        F.approx_count_distinct(F.concat_ws("\u0000", "pumName", "goodName"), rsd).alias("varieties"))


def approx_item_price_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per item and month: approximate median and 90th percentile of the bundle price.

    ``accuracy`` 1000 bounds the rank error at 0.1% of the group, well inside a 1% budget, with a
    sketch per group ten times smaller than at 10000 (small groups stay exact).
    """
    base = dated(df).where(F.col("avgAmt").isNotNull())
    out = base.groupBy(F.col("pumName").alias("pum_name"), month_key("saleDate").alias("month")).agg(
        F.count(F.lit(1)).alias("lots"),
        F.percentile_approx("avgAmt", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("pum_name", "month", "lots", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_varieties(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per month, the (item, variety) pairs holding at least ``min_share`` of the month's rows.

    One scan: a partial-aggregated count per (month, variety), then month totals over that small
    aggregate.  The counts are exact, which is within any error budget.
    """
    base = dated(df).withColumn("month", month_key("saleDate"))
    per_variety = base.groupBy("month", F.col("pumName").alias("pum_name"), F.col("goodName").alias("good_name")).agg(
        F.count(F.lit(1)).alias("est_lots"))
    totals = per_variety.groupBy("month").agg(F.sum("est_lots").alias("_rows"))
    joined = per_variety.join(totals, "month").withColumn("share", ratio("est_lots", "_rows"))
    return joined.where(F.col("share") >= min_share).select("month", "pum_name", "good_name", "est_lots", "share")


def stratified_lot_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample: every row kept independently with ``fraction``, so each category is
    sampled at the same rate.

    A row's draw comes from its file, its place there and the seed, so the same files and seed give the
    same sample however Spark splits them.  ``df`` must be read from Parquet.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(2 ** 52))
    return df.where(draw < fraction * 2 ** 52)


def flower_price_index(df: DataFrame, base_year: int = 2022) -> DataFrame:
    """Monthly price index over the basket of items also sold in the base year, weighted by the quantities
    of that year, so that selling other flowers is no price change."""
    def priced(rows: DataFrame, *keys) -> DataFrame:
        sums = rows.groupBy(*keys, "pumName").agg(F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
        return sums.where("amt > 0 AND qty > 0")

    base = priced(dated(df).where(F.year("saleDate") == base_year)).select(
        "pumName", F.col("amt").alias("base_amt"), F.col("qty").alias("base_qty"))
    total = base.agg(F.sum("base_amt")).first()[0]
    months = priced(dated(df), month_key("saleDate").alias("month"))
    return months.join(base, "pumName").groupBy("month").agg(
        F.count(F.lit(1)).alias("items"),
        (100 * F.sum(F.col("base_qty") * (F.col("amt") / F.col("qty"))) / F.sum("base_amt")).alias("price_index"),
        (F.sum("base_amt") / F.lit(total)).alias("basket_share"))


def landed_row_counts(auction: DataFrame, school_events: DataFrame) -> DataFrame:
    """Rows and distinct rows per landed period of each source."""
    def counts(df: DataFrame, source: str, period) -> DataFrame:
        cols = df.columns
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("period", period)
        return grouped.groupBy("period").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(source).alias("source"), "period", "rows", "distinct_rows")

    a = counts(auction, "auction_lots", F.coalesce(F.date_format("saleDate", "yyyy-MM-dd"), F.lit("none")))
    s = counts(school_events, "school_events", F.col("landed_month"))
    return a.unionByName(s)


# Jobs over a folder of input tables -------------------------------------------------------------

def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(lots(spark, tables_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


run_daily_sales_totals = _job(daily_sales_totals)
run_daily_price_by_category = _job(daily_price_by_category)
run_daily_price_by_item = _job(daily_price_by_item)
run_sales_rollup = _job(sales_rollup)
run_category_pivot = _job(category_pivot)
run_weekday_price_profile = _job(weekday_price_profile)
run_top_items_monthly = _job(top_items_monthly)
run_item_price_change = _job(item_price_change)
run_item_price_moving_average = _job(item_price_moving_average)
run_price_volatility_by_item = _job(price_volatility_by_item)
run_grade_price_spread = _job(grade_price_spread)
run_variety_first_seen = _job(variety_first_seen)
run_auction_hot_item_skew = _job(auction_hot_item_skew)
run_duplicate_lot_report = _job(duplicate_lot_report)
run_price_outlier_lots = _job(price_outlier_lots)
run_sales_gap_days = _job(sales_gap_days)
run_approx_distinct_varieties = _job(approx_distinct_varieties)
run_approx_item_price_quantiles = _job(approx_item_price_quantiles)
run_approx_heavy_varieties = _job(approx_heavy_varieties)
run_stratified_lot_sample = _job(stratified_lot_sample)
run_flower_price_index = _job(flower_price_index)


def run_landed_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows per landed period of the auction and calendar tables."""
    return landed_row_counts(lots(spark, tables_dir), read_table(spark, tables_dir, "school_events"))
