"""Explanatory and predictive models over the daily marts.

* ``price_regression``: ordinary least squares of the daily unit price on temperature and event
  weight, fitted from one aggregation of sufficient statistics (only nine sums reach the driver).
* ``day_clusters``: k-means over standardised (price, temperature, event weight) of sale days.
* ``price_forecast``: a linear model of the daily unit price on weekday, month, temperature,
  event weight and the price level known fourteen days ahead, applied to the next fourteen days
  (temperature there is the month's historical mean; events come from the event calendar).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.functions.numbers import ratio
from petalcast.plans import marts
from petalcast.session import stored
from petalcast.sources import weather as W

HORIZON = 14


def event_weight_by_day(events: DataFrame, **event_params) -> DataFrame:
    """Per date, the weighted events of the price-and-event mart, each event counted once."""
    return marts.weighted_events(events, **event_params).groupBy(F.col("event_date").alias("date")).agg(
        F.sum("modified_event_count").alias("event_weight"))


def training_days(lots: DataFrame, avg_temp: DataFrame, events: DataFrame) -> DataFrame:
    """Days of the flagship mart with price and temperature, with the day's event weight (0 if none):
    x1 temperature, x2 event weight, y price.
    """
    mart = marts.daily_price_and_temp(lots, avg_temp).where(
        F.col("avg_temperature").isNotNull() & F.col("avg_price_per_quantity").isNotNull())
    return mart.join(event_weight_by_day(events), "date", "left").select(
        "date", F.col("avg_temperature").alias("x1"), F.coalesce("event_weight", F.lit(0)).cast("double").alias("x2"),
        F.col("avg_price_per_quantity").alias("y"))


def price_regression(lots: DataFrame, avg_temp: DataFrame, events: DataFrame) -> DataFrame:
    """Least-squares fit of daily unit price on temperature and event weight, with rows used and R squared."""
    d = training_days(lots, avg_temp, events)
    x1, x2, y = F.col("x1"), F.col("x2"), F.col("y")
    s = d.agg(F.count(F.lit(1)).alias("n"), F.sum(x1).alias("a"), F.sum(x2).alias("b"), F.sum(y).alias("c"),
              F.sum(x1 * x1).alias("aa"), F.sum(x2 * x2).alias("bb"), F.sum(x1 * x2).alias("ab"),
              F.sum(x1 * y).alias("ay"), F.sum(x2 * y).alias("by"), F.sum(y * y).alias("yy")).first()
    n = int(s["n"] or 0)
    spark = lots.sparkSession
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("rows", T.LongType()), T.StructField("r2", T.DoubleType())])
    terms = ["intercept", "avg_temperature", "event_weight"]
    if n == 0:
        return spark.createDataFrame([(t, None, 0, None) for t in terms], schema)
    xtx = np.array([[n, s["a"], s["b"]], [s["a"], s["aa"], s["ab"]], [s["b"], s["ab"], s["bb"]]], dtype=float)
    xty = np.array([s["c"], s["ay"], s["by"]], dtype=float)
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    sse = float(s["yy"] - 2 * beta @ xty + beta @ xtx @ beta)
    sst = float(s["yy"] - s["c"] ** 2 / n)
    r2 = 1.0 - sse / sst if sst > 0 else None
    return spark.createDataFrame([(t, float(b), n, r2) for t, b in zip(terms, beta)], schema)


def day_clusters(lots: DataFrame, avg_temp: DataFrame, events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Sale days grouped into ``k`` market regimes by standardised price, temperature and event weight."""
    d = stored(training_days(lots, avg_temp, events), "training-days")  # the fits below read it several times
    assembled = VectorAssembler(inputCols=["y", "x1", "x2"], outputCol="raw").transform(d)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select(F.col("date").alias("sale_date"), F.col("cluster").cast("int"), F.col("y").alias("unit_price"),
                      F.col("x1").alias("avg_temperature"), F.col("x2").alias("event_weight"))


def _price_level(daily: DataFrame) -> DataFrame:
    """Per calendar day of the history, the weighted price of the 28 days ending ``HORIZON`` days before.

    That level is known on every day of a forecast horizon, so training and forecasting share it.
    """
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(HORIZON + 27), -HORIZON)
    return daily.select("date", ratio(F.sum("amt").over(w), F.sum("qty").over(w)).alias("level"))


def price_forecast(lots: DataFrame, avg_temp: DataFrame, events: DataFrame, horizon: int = HORIZON, as_of=None) -> DataFrame:
    """The next ``horizon`` days after the last sale day (or after ``as_of``, using only history up to it)."""
    # one row per sale day: a calendar-sized series, so the level window runs in a single partition
    daily = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("date")).agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    if as_of is not None:
        daily = daily.where(F.col("date") <= F.to_date(F.lit(str(as_of))))
        avg_temp = avg_temp.where(F.col("date") <= F.to_date(F.lit(str(as_of))))
    daily, avg_temp = stored(daily, "daily-sales"), stored(avg_temp, "daily-temperature")  # read by each step of the fit
    last = daily.agg(F.max("date")).first()[0]
    spark = lots.sparkSession
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("date"))
    temps = avg_temp.where(F.col("date").isNotNull() & F.col("avg_temp").isNotNull())
    climate = temps.groupBy(F.month("date").alias("m")).agg(F.avg("avg_temp").alias("clim_temp"))
    # the mart's cutoff would hide the events of the days to forecast
    ev = event_weight_by_day(events, cutoff="9999-12-31")

    history_and_future = daily.select("date", "amt", "qty").unionByName(
        future.select("date", F.lit(None).cast("bigint").alias("amt"), F.lit(None).cast("bigint").alias("qty")))
    level = _price_level(history_and_future)

    def features(days: DataFrame) -> DataFrame:
        f = (days.join(level, "date", "left").join(temps.select("date", "avg_temp"), "date", "left")
             .join(ev, "date", "left").withColumn("m", F.month("date")).join(climate, "m", "left"))
        return f.select("*", (F.weekday("date") + 1).alias("weekday"),
                        F.coalesce("avg_temp", "clim_temp").alias("temp"),
                        F.coalesce("event_weight", F.lit(0)).cast("double").alias("events"))

    train = features(daily.select("date", ratio("amt", "qty").alias("price"))).where(
        F.col("price").isNotNull() & F.col("level").isNotNull() & F.col("temp").isNotNull())
    encoder = OneHotEncoder(inputCols=["weekday", "m"], outputCols=["weekday_vec", "m_vec"], handleInvalid="keep", dropLast=False)
    assembler = VectorAssembler(inputCols=["weekday_vec", "m_vec", "level", "temp", "events"], outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[encoder, assembler, LinearRegression(featuresCol="features", labelCol="price", regParam=0.01)]).fit(train)
    scored = model.transform(features(future).fillna({"temp": 0.0}))
    return scored.select("date", "weekday", F.col("prediction").alias("forecast_price"), F.col("level").alias("price_level"),
                         F.col("temp").alias("avg_temperature"), F.col("events").alias("event_weight"))


def _inputs(spark: SparkSession, tables_dir: str):
    lots, history = marts.load_inputs(spark, tables_dir)
    return lots, W.daily_avg_temp(history), marts.typed_events(spark, tables_dir)


def run_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the explanatory price model for the dashboard panel."""
    return price_regression(*_inputs(spark, tables_dir))


def run_day_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group sale days into market regimes by price, temperature and event weight."""
    return day_clusters(*_inputs(spark, tables_dir))


def run_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the next fourteen days of unit price."""
    return price_forecast(*_inputs(spark, tables_dir))
