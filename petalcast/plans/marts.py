"""The three dashboard marts and joint price/weather/event analytics.

* ``daily_avg_temp``: the mart station's daily average temperature, renamed (no aggregation).
* ``daily_price_and_temp``: each day's quantity-weighted unit price beside that day's temperature.
* ``daily_price_and_event_list``: sales per (day, lot quantity) beside weighted events, keeping
  sales-only and event-only days.

Sales are aggregated before any join (Catalyst does not move an aggregate below a join), and
event filters run before the full outer join so sales-only days survive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.functions.numbers import ratio, ratio_of_nonzero, ratio_or_fail
from petalcast.session import new_run_dir, read_table, spread
from petalcast.sinks import store
from petalcast.sources import weather as W
from petalcast.sources.typed_load import enforce_budget, event_list_checked, good_event_list

GRADUATION = "졸업식"  # graduation ceremony
GRADUATION_THRESHOLD = 100
EVENT_CUTOFF = "2024-01-14"
GRADUATION_WEIGHT = 5
OTHER_EVENT_WEIGHT = 5000


def daily_unit_price(lots: DataFrame) -> DataFrame:
    """Per sale day: revenue sum over quantity sum; the job fails on a day whose quantity sums to 0."""
    per_day = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("date")).agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    return per_day.select("date", ratio_or_fail("amt", "qty", "a sale day has a total quantity of 0").alias("avg_price_per_quantity"))


def daily_price_and_temp(lots: DataFrame, avg_temp: DataFrame) -> DataFrame:
    """Days present in both sales and weather, with temperature (NULL kept) and unit price."""
    weather = avg_temp.where(F.col("date").isNotNull()).select("date", F.col("avg_temp").alias("avg_temperature"))
    return weather.join(daily_unit_price(lots), "date").select("date", "avg_temperature", "avg_price_per_quantity")


def weighted_events(events: DataFrame, threshold: int = GRADUATION_THRESHOLD, cutoff: str = EVENT_CUTOFF,
                    graduation_weight: int = GRADUATION_WEIGHT, other_weight: int = OTHER_EVENT_WEIGHT) -> DataFrame:
    """Typed events kept by (name <> graduation OR count >= threshold) AND date < cutoff, weighted."""
    name, count = F.col("event_name"), F.col("event_count")
    keep = ((name != GRADUATION) | (count >= threshold)) & (F.col("event_date") < F.to_date(F.lit(cutoff)))
    weight = F.when(name == GRADUATION, count * graduation_weight).otherwise(count * other_weight)
    # ``keep`` is NULL for NULL names or dates, and where() drops NULL as false
    return events.where(keep).select("event_date", "event_name", weight.alias("modified_event_count"))


def daily_price_and_event_list(lots: DataFrame, events: DataFrame, **params) -> DataFrame:
    """Sales per (day, lot quantity) full-outer-joined with weighted events on the date."""
    sales = lots.groupBy("saleDate", "totQty").agg(F.sum("totAmt").alias("totAmt"))
    ev = weighted_events(events, **params)
    joined = sales.join(ev, sales["saleDate"] == ev["event_date"], "full")
    return joined.select(
        F.coalesce(sales["saleDate"], ev["event_date"]).alias("date"),
        sales["totAmt"], sales["totQty"], ev["event_name"], ev["modified_event_count"])


def daily_event_weight(lots: DataFrame, events: DataFrame, **event_params) -> DataFrame:
    """Per day: revenue beside the day's event weight, each event counted once."""
    sales = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("date")).agg(
        F.sum("totAmt").alias("tot_amt"))
    ev = weighted_events(events, **event_params).groupBy(F.col("event_date").alias("date")).agg(
        F.sum("modified_event_count").alias("event_weight"), F.count(F.lit(1)).alias("events"))
    return sales.join(ev, "date", "full").select(
        "date", "tot_amt", "event_weight", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def monthly_price_and_temp(lots: DataFrame, avg_temp: DataFrame) -> DataFrame:
    """Per calendar month: sale days and weighted unit price beside the mean daily temperature and its
    day count.
    """
    sales = lots.where(F.col("saleDate").isNotNull()).groupBy(F.date_format("saleDate", "yyyy-MM").alias("month")).agg(
        F.countDistinct("saleDate").alias("sale_days"), F.sum("totAmt").alias("_a"), F.sum("totQty").alias("_q"))
    temp = avg_temp.where(F.col("date").isNotNull() & F.col("avg_temp").isNotNull()).groupBy(
        F.date_format("date", "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("temp_days"), F.avg("avg_temp").alias("mean_temp"))
    joined = sales.join(temp, "month", "full")
    return joined.select(
        "month", F.coalesce("sale_days", F.lit(0)).cast("bigint").alias("sale_days"), ratio_of_nonzero("_a", "_q").alias("unit_price"),
        F.coalesce("temp_days", F.lit(0)).cast("bigint").alias("temp_days"), "mean_temp")


def price_temperature_correlation(mart: DataFrame) -> DataFrame:
    """Per year: population Pearson correlation and least-squares slope of price on temperature."""
    x, y = F.col("avg_temperature"), F.col("avg_price_per_quantity")
    rows = mart.where(x.isNotNull() & y.isNotNull())
    g = rows.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.corr(x, y).alias("_r"), F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    ok = (F.col("days") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("year", "days", F.when(ok, F.col("_r")).alias("pearson"), F.when(ok, F.col("_cxy") / F.col("_vx")).alias("slope"))


def _price_over_days(lots: DataFrame, days: DataFrame, key: str) -> DataFrame:
    """Weighted unit price of the sales on each group of days (days: date, key, extra)."""
    per_day = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("date")).agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    return days.join(per_day, "date").groupBy(key)


def temperature_band_price(lots: DataFrame, avg_temp: DataFrame, width: int = 5) -> DataFrame:
    """Weighted unit price of the sales on days in each ``width``-degree band of average temperature."""
    days = avg_temp.where(F.col("date").isNotNull() & F.col("avg_temp").isNotNull()).select(
        "date", (F.floor(F.col("avg_temp") / width) * width).cast("int").alias("band_low"))
    g = _price_over_days(lots, days, "band_low").agg(
        F.count(F.lit(1)).alias("days"), F.sum("amt").alias("_a"), F.sum("qty").alias("_q"))
    return g.select("band_low", "days", ratio("_a", "_q").alias("unit_price"))


def rain_day_price(lots: DataFrame, typed_weather: DataFrame, station: int = W.MART_STATION) -> DataFrame:
    """Weighted unit price, sale days and mean rain on rainy versus dry days at the mart station."""
    days = typed_weather.where((F.col("stn_id") == station) & F.col("tm").isNotNull()).select(
        F.col("tm").alias("date"), F.when(F.col("sumRn") > 0, "rain").otherwise("dry").alias("day_class"),
        F.coalesce("sumRn", F.lit(0.0)).alias("rain"))
    g = _price_over_days(lots, days, "day_class").agg(
        F.count(F.lit(1)).alias("days"), F.sum("amt").alias("_a"), F.sum("qty").alias("_q"), F.avg("rain").alias("mean_rain"))
    return g.select("day_class", "days", ratio("_a", "_q").alias("unit_price"), "mean_rain")


def asof_temperature_join(lots: DataFrame, avg_temp: DataFrame) -> DataFrame:
    """Every sale day with the latest temperature reading on or before it."""
    from petalcast.operators.asof import asof_join

    sales = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("sale_date")).agg(
        F.sum("totAmt").alias("_a"), F.sum("totQty").alias("_q"))
    sales = sales.select("sale_date", ratio("_a", "_q").alias("unit_price"))
    readings = avg_temp.where(F.col("date").isNotNull() & F.col("avg_temp").isNotNull()).select(
        F.col("date").alias("temp_date"), "avg_temp")
    joined = asof_join(sales, readings, "sale_date", "temp_date")
    return joined.select("sale_date", "unit_price", "temp_date", "avg_temp",
                         F.datediff("sale_date", "temp_date").cast("int").alias("lag_days"))


def event_window_price_effect(lots: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Weighted unit price in the ``days`` before each event versus the ``days`` starting on it.

    Events are few; each is expanded to its 2 x ``days`` calendar days and equi-joined with the
    per-day sales aggregate, so no range join is needed.
    """
    ev = events.where(F.col("event_date").isNotNull() & F.col("event_name").isNotNull()).select(
        "event_date", "event_name").distinct()
    offsets = F.sequence(F.lit(-days), F.lit(days - 1))
    expanded = ev.select("event_date", "event_name", F.explode(offsets).alias("off")).withColumn(
        "date", F.date_add("event_date", F.col("off")))
    per_day = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("date")).agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    j = expanded.join(per_day, "date", "left")
    before, after = F.col("off") < 0, F.col("off") >= 0
    g = j.groupBy("event_date", "event_name").agg(
        F.sum(F.when(before, F.col("amt"))).alias("ba"), F.sum(F.when(before, F.col("qty"))).alias("bq"),
        F.sum(F.when(after, F.col("amt"))).alias("aa"), F.sum(F.when(after, F.col("qty"))).alias("aq"))
    out = g.select("event_date", "event_name", ratio_of_nonzero("ba", "bq").alias("before_price"),
                   ratio_of_nonzero("aa", "aq").alias("after_price"))
    return out.withColumn("lift", ratio("after_price", "before_price") - F.lit(1.0))


def event_item_price_effect(lots: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Per listed event and item: weighted unit price and quantity in the ``days`` before the event
    versus the ``days`` starting on it, for items sold in either window.

    Sales are reduced to (day, item) sums first; each event is expanded to its 2 x ``days``
    calendar days and equi-joined on the day.
    """
    ev = events.where(F.col("event_date").isNotNull() & F.col("event_name").isNotNull()).select(
        "event_date", "event_name").distinct()
    expanded = ev.select("event_date", "event_name", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("off")).withColumn(
        "date", F.date_add("event_date", F.col("off")))
    per_item = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("date"), F.col("pumName").alias("pum_name")).agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    j = expanded.join(per_item, "date")
    before, after = F.col("off") < 0, F.col("off") >= 0
    g = j.groupBy("event_date", "event_name", "pum_name").agg(
        F.sum(F.when(before, F.col("amt"))).alias("ba"), F.sum(F.when(before, F.col("qty"))).alias("before_qty"),
        F.sum(F.when(after, F.col("amt"))).alias("aa"), F.sum(F.when(after, F.col("qty"))).alias("after_qty"))
    out = g.select("event_date", "event_name", "pum_name", ratio("ba", "before_qty").alias("before_price"),
                   ratio("aa", "after_qty").alias("after_price"), "before_qty", "after_qty")
    return out.withColumn("lift", ratio("after_price", "before_price") - F.lit(1.0))


# Inputs -------------------------------------------------------------------------------------------

def load_inputs(spark: SparkSession, tables_dir: str):
    """Landed auction records and the weather history (documented keys) of ``tables_dir``."""
    lots = read_table(spark, tables_dir, "auction_lots")
    # the marts need only documented keys, so the key-discovery pass of the full history is skipped
    history = W.weather_history(spread(read_table(spark, tables_dir, "weather_pages")), keys=list(W.WEATHER_KEYS))
    return lots, history


def typed_events(spark: SparkSession, tables_dir: str, budget: int | None = None) -> DataFrame:
    """The typed event list; with ``budget`` the load fails above that many bad rows."""
    checked = event_list_checked(read_table(spark, tables_dir, "event_list"))
    if budget is not None:
        enforce_budget(checked, budget, "event list")
    return good_event_list(checked)


# Jobs ---------------------------------------------------------------------------------------------

MART_NAMES = ("daily_avg_temp", "daily_price_and_temp", "daily_price_and_event_list")


def release_marts(marts: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write marts as one release and read them back.

    All go into one new version folder, whose marker is written once every mart has been, so
    readers never see a part of a release.
    """
    spark = next(iter(marts.values())).sparkSession
    release = store.version_path(f"{root}/marts", store.next_version(spark, f"{root}/marts"))
    for name, df in marts.items():
        df.write.mode("overwrite").parquet(f"{release}/{name}")
    store.write_marker(spark, f"{release}/{store.RELEASE_MARKER}", dt.datetime.now(dt.timezone.utc).isoformat())
    return {name: spark.read.parquet(f"{release}/{name}") for name in marts}


def read_released_mart(spark: SparkSession, store_dir: str, name: str) -> DataFrame | None:
    """A mart as of the latest release that holds it, or ``None`` when there is none."""
    root = f"{store_dir}/marts"
    for version in reversed(store.list_versions(spark, root, require=store.RELEASE_MARKER)):
        path = f"{store.version_path(root, version)}/{name}"
        if store.exists(spark, path):
            return spark.read.parquet(path)
    return None


def run_daily_avg_temp(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the temperature mart and replace its table."""
    _, history = load_inputs(spark, tables_dir)
    return release_marts({"daily_avg_temp": W.daily_avg_temp(history)}, store_dir or new_run_dir(spark, "marts"))["daily_avg_temp"]


def run_daily_price_and_temp(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Flagship mart; the table is replaced only after the query succeeded."""
    lots, history = load_inputs(spark, tables_dir)
    mart = daily_price_and_temp(lots, W.daily_avg_temp(history))
    return release_marts({"daily_price_and_temp": mart}, store_dir or new_run_dir(spark, "marts"))["daily_price_and_temp"]


def run_daily_price_and_event_list(spark: SparkSession, tables_dir: str, store_dir: str | None = None, **event_params) -> DataFrame:
    """Build the price-and-event mart from the typed event list (bad-row budget enforced) and replace
    its table.
    """
    lots = read_table(spark, tables_dir, "auction_lots")
    mart = daily_price_and_event_list(lots, typed_events(spark, tables_dir, budget=10), **event_params)
    return release_marts({"daily_price_and_event_list": mart}, store_dir or new_run_dir(spark, "marts"))["daily_price_and_event_list"]


def build_marts(lots: DataFrame, avg_temp: DataFrame, events: DataFrame, **event_params) -> dict[str, DataFrame]:
    """The three dashboard marts from a sales, a temperature and an event table."""
    return {
        "daily_avg_temp": avg_temp,
        "daily_price_and_temp": daily_price_and_temp(lots, avg_temp),
        "daily_price_and_event_list": daily_price_and_event_list(lots, events, **event_params),
    }


def run_daily_mart_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None, **event_params) -> DataFrame:
    """Rebuild all three marts as one release and report the size and days of each."""
    lots, history = load_inputs(spark, tables_dir)
    built = release_marts(build_marts(lots, W.daily_avg_temp(history), typed_events(spark, tables_dir, budget=10), **event_params),
                          store_dir or new_run_dir(spark, "marts"))
    sizes = [df.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date"))
             for name, df in built.items()]
    return sizes[0].unionByName(sizes[1]).unionByName(sizes[2])


def run_daily_event_weight(spark: SparkSession, tables_dir: str, **event_params) -> DataFrame:
    """Per day: revenue beside the day's total event weight, each event counted once."""
    return daily_event_weight(read_table(spark, tables_dir, "auction_lots"), typed_events(spark, tables_dir), **event_params)


def run_monthly_price_and_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weighted unit price beside the month's mean temperature."""
    lots, history = load_inputs(spark, tables_dir)
    return monthly_price_and_temp(lots, W.daily_avg_temp(history))


def run_price_temperature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: Pearson correlation and slope of daily price on temperature over the flagship mart."""
    lots, history = load_inputs(spark, tables_dir)
    return price_temperature_correlation(daily_price_and_temp(lots, W.daily_avg_temp(history)))


def run_temperature_band_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted unit price by five-degree temperature band."""
    lots, history = load_inputs(spark, tables_dir)
    return temperature_band_price(lots, W.daily_avg_temp(history))


def run_rain_day_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit prices on rainy versus dry days at the mart station."""
    lots, history = load_inputs(spark, tables_dir)
    return rain_day_price(lots, W.typed_weather(history))


def run_asof_temperature_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale day with the latest temperature reading on or before it."""
    lots, history = load_inputs(spark, tables_dir)
    return asof_temperature_join(lots, W.daily_avg_temp(history))


def run_event_window_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed event: weighted unit price in the week before versus the week from the event day."""
    return event_window_price_effect(read_table(spark, tables_dir, "auction_lots"), typed_events(spark, tables_dir))


def holiday_price_effect(lots: DataFrame, holidays: DataFrame, days: int = 7) -> DataFrame:
    """Per public holiday and item: weighted unit price in the week before and the week after, without the
    holiday itself, and the change between them."""
    offsets = F.array(*[F.lit(d) for d in range(-days, days + 1) if d])
    windows = holidays.select(F.col("date").alias("holiday_date"), F.col("name").alias("holiday_name")).distinct().select(
        "holiday_date", "holiday_name", F.explode(offsets).alias("offset")).select(
        "holiday_date", "holiday_name", F.expr("date_add(holiday_date, offset)").alias("saleDate"), (F.col("offset") < 0).alias("before"))
    per_day = lots.groupBy("saleDate", F.col("pumName").alias("pum_name")).agg(F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    before = F.col("before")
    sums = per_day.join(windows, "saleDate").groupBy("holiday_date", "holiday_name", "pum_name").agg(
        F.sum(F.when(before, F.col("amt"))).alias("ba"), F.sum(F.when(before, F.col("qty"))).alias("bq"),
        F.sum(F.when(~before, F.col("amt"))).alias("aa"), F.sum(F.when(~before, F.col("qty"))).alias("aq"))
    out = sums.select("holiday_date", "holiday_name", "pum_name", ratio("ba", "bq").alias("before_price"), ratio("aa", "aq").alias("after_price"))
    return out.withColumn("lift", ratio("after_price", "before_price") - F.lit(1.0))


def run_event_item_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed event and item: price and quantity in the week before versus the week from the
    event day.
    """
    return event_item_price_effect(read_table(spark, tables_dir, "auction_lots"), typed_events(spark, tables_dir))


def run_holiday_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each public holiday and item: unit price in the week before versus the week after."""
    return holiday_price_effect(read_table(spark, tables_dir, "auction_lots"), read_table(spark, tables_dir, "public_holidays"))
