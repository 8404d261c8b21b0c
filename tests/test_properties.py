"""Properties of merges, spines and the price-and-event mart on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petalcast.operators.merge import merge_existing_wins, merge_new_wins
from petalcast.operators.spine import date_spine
from petalcast.plans import marts

DAY0 = dt.date(2024, 1, 1)
days = st.integers(min_value=0, max_value=20).map(lambda d: DAY0 + dt.timedelta(days=d))
counts = st.lists(st.tuples(days, st.integers(min_value=-2, max_value=9)), max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame(rows, "date date, event_count bigint")


@SETTINGS
@given(new=counts, stored=counts)
def test_merges_leave_unique_keys_and_are_idempotent(spark, new, stored):
    new_df = frame(spark, new).dropDuplicates(["date"])
    stored_df = frame(spark, stored)
    once = merge_new_wins(new_df, stored_df, ["date"], ties=[F.col("event_count").desc()])
    twice = merge_new_wins(new_df, once, ["date"], ties=[F.col("event_count").desc()])
    rows = once.collect()
    assert len(rows) == len({r.date for r in rows}) == len({d for d, _ in new} | {d for d, _ in stored})
    assert sorted(map(tuple, rows)) == sorted(map(tuple, twice.collect()))
    kept = merge_existing_wins(once, new_df, ["date"])
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, once.collect()))


@SETTINGS
@given(start=days, length=st.integers(min_value=-3, max_value=40))
def test_spine_is_gap_free(spark, start, length):
    end = start + dt.timedelta(days=length)
    got = sorted(r.date for r in date_spine(spark, start.isoformat(), end.isoformat()).collect())
    expected = [start + dt.timedelta(days=i) for i in range(length + 1)] if length >= 0 else []
    assert got == expected


sales = st.lists(st.tuples(days, st.integers(min_value=0, max_value=1000), st.integers(min_value=1, max_value=5)), min_size=1, max_size=15)


@SETTINGS
@given(rows=sales, event_days=st.sets(days, max_size=5))
def test_price_and_event_mart_conserves_revenue_with_unique_event_days(spark, rows, event_days):
    lots = spark.createDataFrame([(d, a, q) for d, a, q in rows], "saleDate date, totAmt bigint, totQty bigint")
    events = spark.createDataFrame([(d, "기념일", 1) for d in event_days], "event_date date, event_name string, event_count bigint")
    mart = marts.daily_price_and_event_list(lots, events)
    assert mart.agg(F.sum("totAmt")).first()[0] == sum(a for _, a, _ in rows)
    one = sorted(map(tuple, mart.collect()), key=str)
    spread = sorted(map(tuple, marts.daily_price_and_event_list(lots.repartition(7), events.repartition(3)).collect()), key=str)
    assert one == spread
