"""Versions of the event list, clean-up beside readers, and the rebuild from the newest calendars."""

import datetime as dt
import os

import pytest

from petalcast.plans import calendar, event_list
from petalcast.sinks import store
from petalcast.streaming.school import PAGE_SCHEMA
from tests.compare import data_dir, normalized


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_versions_equal_month_by_month_runs(spark, store_dir, dataset):
    tables = data_dir(dataset)
    events = spark.read.parquet(f"{tables}/school_events.parquet").cache()
    counts = calendar.stored_counts(spark.read.parquet(f"{tables}/graduation_counts.parquet")).cache()
    state = calendar.stored_event_list(spark.read.parquet(f"{tables}/event_list.parquet")).cache()
    months = [d.strftime("%Y-%m") for d in calendar.month_starts(events)]
    found = event_list.run_event_list_versions(spark, tables, store_dir, keep=len(months)).toPandas()
    assert sorted(found.version.unique()) == months
    for last in (months[0], months[1], months[-1]):
        want = calendar.backfill(events.where(events.landed_month <= last), counts, state)[1]
        got = found[found.version == last][["event_date", "event_name", "event_count"]]
        assert normalized(got.itertuples(index=False)) == normalized(want.collect())


def test_clean_up_spares_readers_and_other_runs(spark, store_dir):
    root = f"{store_dir}/table"
    store.write_version(spark.range(1), root, version=1)  # another run's version
    own = store.OwnVersions(spark, root)
    for version in range(2, 7):
        own.write(spark.range(version), version)
    with store.reading(spark, root, 3) as rows:
        assert own.keep_newest(2) == [2, 4]
        assert rows.count() == 3
    assert store.list_versions(spark, root) == [1, 3, 5, 6]
    assert not os.path.exists(store.version_path(root, 2))
    assert own.keep_newest(2) == [3] and own.keep_newest(2) == []
    with pytest.raises(FileNotFoundError), store.reading(spark, root, 3):
        pass
