"""Streams over shuffled, split input, stopped and restarted, end equal to the batch jobs."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq

from petalcast.plans import calendar
from petalcast.sources import auction as A
from petalcast.sources import weather as W
from petalcast.streaming import auction as auction_stream
from petalcast.streaming import calendar as calendar_stream
from petalcast.streaming import common as C
from petalcast.streaming import weather as weather_stream
from tests.compare import data_dir, normalized


def split_files(table: str, dataset: str, parts: int, seed: int) -> list[str]:
    """Write the table's rows, shuffled, as ``parts`` files in a fresh folder."""
    t = pq.read_table(os.path.join(data_dir(dataset), f"{table}.parquet"))
    df = t.to_pandas().sample(frac=1.0, random_state=seed).reset_index(drop=True)
    out = tempfile.mkdtemp(prefix=f"{table}-", dir="/tmp")
    paths = []
    import pyarrow as pa

    for i in range(parts):
        chunk = pa.Table.from_pandas(df.iloc[i::parts], schema=t.schema, preserve_index=False)
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def feed_in_two_rounds(spark, files, schema, handler, root):
    """Run the stream on the first half of the files, stop, add the rest and resume."""
    source = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    half = len(files) // 2
    for rounds in (files[:half], files[half:]):
        for f in rounds:
            os.link(f, os.path.join(source, os.path.basename(f)))
        stream = C.read_stream(spark, source, schema, max_files_per_trigger=1)
        C.run_until_caught_up(stream, handler, f"{root}/checkpoint", f"test_{os.path.basename(root)}")


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_auction_stream_equals_batch_ingest(spark, store_dir):
    files = split_files("auction_pages", "sf0.001", 5, seed=3)
    feed_in_two_rounds(spark, files, auction_stream.PAGE_SCHEMA, lambda df, b: auction_stream.publish_batch(df, b, store_dir), store_dir)
    pages = spark.read.parquet(os.path.join(data_dir("sf0.001"), "auction_pages.parquet"))
    assert rows(auction_stream.landed_view(spark, store_dir)) == rows(A.landed_auction_items(pages))
    totals = auction_stream.totals_view(spark, store_dir)
    items = A.landed_auction_items(pages)
    assert totals.count() == items.select("base_date").distinct().count()
    assert totals.agg({"lots": "sum"}).first()[0] == items.count()


def test_weather_stream_equals_batch_history(spark, store_dir):
    files = split_files("weather_pages", "odd", 4, seed=5)
    feed_in_two_rounds(spark, files, weather_stream.PAGE_SCHEMA, lambda df, b: weather_stream.update_batch(df, b, store_dir), store_dir)
    pages = spark.read.parquet(os.path.join(data_dir("odd"), "weather_pages.parquet"))
    batch = W.weather_history(pages, keys=list(W.WEATHER_KEYS))
    assert rows(weather_stream.history_view(spark, store_dir)) == rows(batch)


def test_event_refresh_stream_equals_backfill(spark, store_dir):
    tables = data_dir("sf0.001")
    files = split_files("school_events", "sf0.001", 4, seed=11)
    counts = calendar.stored_counts(spark.read.parquet(f"{tables}/graduation_counts.parquet"))
    stored = calendar.stored_event_list(spark.read.parquet(f"{tables}/event_list.parquet"))
    feed_in_two_rounds(spark, files, calendar_stream.EVENT_SCHEMA,
                       lambda df, b: calendar_stream.fold_batch(df, b, store_dir, counts, stored), store_dir)
    events = spark.read.parquet(f"{tables}/school_events.parquet")
    _, expected = calendar.backfill(events, counts, stored)
    assert rows(calendar_stream.list_view(spark, store_dir)) == rows(expected)


def test_summed_up_decisions_equal_all_decisions(spark, store_dir, monkeypatch):
    monkeypatch.setattr(C, "BATCHES_PER_SUMMARY", 3)
    expected = {}
    for batch, days in enumerate(["ab", "bc", "a", "d", "bd", "e", "e", "ab"]):
        decisions = spark.createDataFrame([(d, 10 * batch) for d in days], "base_date string, run_id long")
        for _ in range(2):  # a restarted stream repeats its last batch
            C.write_decisions(decisions, store_dir, batch, ["base_date"])
        expected |= {d: (10 * batch, batch) for d in days}
        found = C.latest_decisions(spark, store_dir, ["base_date"]).collect()
        assert {r.base_date: (r.run_id, r.batch_id) for r in found} == expected and len(found) == len(expected)
    assert C.store.list_versions(spark, f"{store_dir}/decision_summaries") == [2, 5]


def test_weather_batches_parse_and_rewrite_only_what_is_new(spark, store_dir, monkeypatch):
    """Made-up replies: a repeated batch changes nothing, and months without news are not written again."""
    def page(response_id, day, minute, temp):
        body = json.dumps({"response": {"body": {"items": {"item": [{"tm": day, "avgTa": temp}]}}}})
        return response_id, 108, "", "", 1, 1, 200, dt.datetime(2024, 1, 1, 0, minute), body

    parsed = []
    parse = W.parse_responses
    monkeypatch.setattr(weather_stream.W, "parse_responses", lambda pages: parsed.append(pages.count()) or parse(pages))
    batches = [[page(1, "2024-01-01", 1, "1"), page(2, "2024-02-01", 5, "2")], [page(3, "2024-02-01", 3, "old"), page(4, "2024-02-02", 3, "3")],
               [page(5, None, 1, "no day")]]
    for number, batch in enumerate(batches):
        for _ in range(2):  # a restarted stream repeats its last batch
            weather_stream.update_batch(spark.createDataFrame(batch, weather_stream.PAGE_SCHEMA), number, store_dir)
    assert parsed == [2, 2, 2, 2, 1, 1]
    found = weather_stream.history_view(spark, store_dir).collect()
    assert sorted((r.tm or "", r.avgTa) for r in found) == [("", "no day"), ("2024-01-01", "1"), ("2024-02-01", "2"), ("2024-02-02", "3")]
    assert sorted(os.listdir(f"{store_dir}/state/month=2024-01")) == ["batch_id=0"]
