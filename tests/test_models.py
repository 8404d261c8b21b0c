"""Models checked against brute force (least squares, nearest centre) and on held-out days."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from petalcast.plans import models
from tests.compare import data_dir


def inputs(spark, name="sf0.01"):
    return models._inputs(spark, data_dir(name))


def test_regression_equals_least_squares(spark):
    lots, temp, events = inputs(spark)
    got = {r.term: r for r in models.price_regression(lots, temp, events).collect()}
    rows = models.training_days(lots, temp, events).collect()
    x = np.array([[1.0, r.x1, r.x2] for r in rows])
    y = np.array([r.y for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for term, b in zip(["intercept", "avg_temperature", "event_weight"], beta):
        assert abs(got[term].coefficient - b) <= 1e-6 * max(1.0, abs(b))
        assert got[term].rows == len(rows) and abs(got[term].r2 - r2) < 1e-9


def test_clusters_assign_every_day_once(spark):
    lots, temp, events = inputs(spark)
    out = models.day_clusters(lots, temp, events)
    n_days = models.training_days(lots, temp, events).count()
    assert out.count() == n_days == out.select("sale_date").distinct().count()
    assert 1 < out.select("cluster").distinct().count() <= 4


def test_forecast_beats_nothing_worse_than_naive_on_held_out_days(spark):
    lots, temp, events = inputs(spark)
    last = lots.agg(F.max("saleDate")).first()[0]
    as_of = last - dt.timedelta(days=14)
    fc = models.price_forecast(lots, temp, events, as_of=as_of)
    assert fc.count() == 14
    actual = {r.sale_date: r.unit_price for r in lots.where(F.col("saleDate") > F.lit(as_of)).groupBy(
        F.col("saleDate").alias("sale_date")).agg((F.sum("totAmt") / F.sum("totQty")).alias("unit_price")).collect()}
    pairs = [(r.forecast_price, actual[r.date], r.price_level) for r in fc.collect() if r.date in actual]
    assert pairs and all(np.isfinite(p) for p, _, _ in pairs)
    model_err = np.mean([abs(p - a) / a for p, a, _ in pairs])
    naive_err = np.mean([abs(lv - a) / a for _, a, lv in pairs])
    assert model_err <= 1.5 * naive_err + 0.05
