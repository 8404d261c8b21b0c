"""The page-ingest jobs against plain-Python versions written from their definitions."""

import datetime as dt
import json
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from petalcast.sources import auction as A
from petalcast.sources import weather as W
from tests.compare import data_dir, normalized

INT = re.compile(r"-?[0-9]+")


def as_long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and INT.fullmatch(v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def as_date(v):
    if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def pages(table, dataset):
    return pq.read_table(os.path.join(data_dir(dataset), f"{table}.parquet")).to_pylist()


def auction_runs(dataset):
    """Per run: its pages (with parsed items), completeness and fetch order."""
    by_run = {}
    for p in pages("auction_pages", dataset):
        items = None
        if p["status_code"] == 200 and p["body"] is not None:
            try:
                got = json.loads(p["body"])["response"]["items"]
                items = got if isinstance(got, list) else None
            except (ValueError, KeyError, TypeError):
                items = None
        by_run.setdefault(p["run_id"], []).append(dict(p, items=items))
    runs = {}
    for run_id, ps in by_run.items():
        ok_with_items = sorted((p for p in ps if p["items"]), key=lambda p: (p["flower_gubn"], p["current_page"]))
        first_keys = set(ok_with_items[0]["items"][0]) if ok_with_items else set()
        complete = True
        for cat in (1, 2, 3, 4):
            cp = sorted((p for p in ps if p["flower_gubn"] == cat), key=lambda p: p["current_page"])
            if not cp or [p["current_page"] for p in cp] != list(range(1, len(cp) + 1)) or any(p["items"] is None for p in cp):
                complete = False
                break
            if any(len(p["items"]) != p["count_per_page"] for p in cp[:-1]) or not len(cp[-1]["items"]) < cp[-1]["count_per_page"]:
                complete = False
                break
        if complete and any(set(it) - first_keys for p in ps if p["items"] for it in p["items"]):
            complete = False
        runs[run_id] = {"pages": ps, "complete": complete, "day": ps[0]["base_date"], "first_keys": first_keys,
                        "has_items": bool(ok_with_items), "order": (max(p["fetched_at"] for p in ps), run_id)}
    return runs


def auction_items(dataset):
    runs = auction_runs(dataset)
    by_run = {r: v["pages"] for r, v in runs.items()}
    published = {}
    for run_id, v in runs.items():
        if v["complete"] and (v["day"] not in published or v["order"] > published[v["day"]][0]):
            published[v["day"]] = (v["order"], run_id)
    out = []
    winners = {run for _, run in published.values()}
    for run_id in winners:
        for p in by_run[run_id]:
            for pos, it in enumerate(p["items"] or []):
                out.append((as_date(p["base_date"]), run_id, p["flower_gubn"], p["current_page"], pos, as_date(it.get("saleDate")),
                            as_long(it.get("flowerGubn")), it.get("pumName"), it.get("goodName"), it.get("lvNm"),
                            *[as_long(it.get(k)) for k in ("maxAmt", "minAmt", "avgAmt", "totAmt", "totQty")]))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_auction_ingest_matches_plain_python(spark, dataset):
    df = A.landed_auction_items(spark.read.parquet(os.path.join(data_dir(dataset), "auction_pages.parquet")))
    assert normalized([tuple(r) for r in df.collect()]) == normalized(auction_items(dataset))


def weather_rows(dataset, keys):
    best = {}
    for p in pages("weather_pages", dataset):
        if p["status_code"] != 200 or p["body"] is None:
            continue
        try:
            items = json.loads(p["body"])["response"]["body"]["items"]["item"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(items, list):
            continue
        for it in items:
            key = (p["stn_id"], it.get("tm"))
            order = (p["fetched_at"], p["response_id"])
            if key not in best or order > best[key][0]:
                best[key] = (order, it)
    return [(stn,) + tuple(it.get(k) for k in keys) for (stn, _), (_, it) in best.items()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_weather_history_matches_plain_python(spark, dataset):
    df = W.weather_history(spark.read.parquet(os.path.join(data_dir(dataset), "weather_pages.parquet")))
    keys = df.columns[1:]
    assert normalized([tuple(r) for r in df.collect()]) == normalized(weather_rows(dataset, keys))


def test_school_landing_fails_naming_schools_without_a_complete_fetch(spark):
    from petalcast.plans import calendar

    # the dirty tables hold a status-200 reply with no body and no retry
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "school_schedule_pages.parquet"))
    with pytest.raises(RuntimeError, match="no complete fetch for school"):
        calendar.school_month_rows(raw)


def n_items(run):
    return sum(len(p["items"] or []) for p in run["pages"])


def run_amount(run):
    vals = [as_long(it.get("totAmt")) for p in run["pages"] for it in (p["items"] or [])]
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_day_status_matches_plain_python(spark, dataset):
    runs = auction_runs(dataset)
    expected = []
    for day in {v["day"] for v in runs.values()}:
        rs = [v for v in runs.values() if v["day"] == day]
        done = sorted((v for v in rs if v["complete"]), key=lambda v: v["order"])
        pub = done[-1] if done else None
        items = n_items(pub) if pub else 0
        status = "published" if items > 0 else "empty" if pub else "failed"
        expected.append((as_date(day), len(rs), sum(not v["complete"] for v in rs), pub["order"][1] if pub else None, items, status))
    df = A.day_status(spark.read.parquet(os.path.join(data_dir(dataset), "auction_pages.parquet")))
    assert normalized([tuple(r) for r in df.collect()]) == normalized(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_late_revisions_match_plain_python(spark, dataset):
    from petalcast.plans import auction

    runs = auction_runs(dataset)
    expected = []
    for day in {v["day"] for v in runs.values()}:
        done = sorted((v for v in runs.values() if v["day"] == day and v["complete"]), key=lambda v: v["order"])
        if len(done) >= 2:
            a, b = done[0], done[-1]
            hours = (b["order"][0] - a["order"][0]).total_seconds() / 3600
            expected.append((as_date(day), a["order"][1], b["order"][1], hours, n_items(a), n_items(b), run_amount(a), run_amount(b)))
    df = auction.auction_late_revisions(spark.read.parquet(os.path.join(data_dir(dataset), "auction_pages.parquet")))
    assert normalized([tuple(r) for r in df.collect()]) == normalized(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_record_keys_and_drift_match_plain_python(spark, dataset):
    from petalcast.plans import auction

    runs = auction_runs(dataset)
    counts, key_runs = {}, {}
    for run_id, v in runs.items():
        for p in v["pages"]:
            for it in p["items"] or []:
                for k in it:
                    counts[k] = counts.get(k, 0) + 1
                    key_runs.setdefault(k, set()).add(run_id)
    with_items = [v for v in runs.values() if v["has_items"]]
    expected = [(k, n, len(key_runs[k]), bool(with_items) and all(k in v["first_keys"] for v in with_items)) for k, n in counts.items()]
    pages_df = spark.read.parquet(os.path.join(data_dir(dataset), "auction_pages.parquet"))
    assert normalized([tuple(r) for r in auction.auction_record_keys(pages_df).collect()]) == normalized(expected)

    drift = []
    for run_id, v in runs.items():
        items = [it for p in v["pages"] for it in (p["items"] or [])]
        extra = sorted({k for it in items for k in it} - v["first_keys"])
        if extra:
            drift.append((run_id, as_date(v["day"]), extra, sum(1 for it in items if set(it) - v["first_keys"])))
    assert normalized([tuple(r) for r in auction.auction_schema_drift(pages_df).collect()]) == normalized(drift)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_late_revision_impact_matches_plain_python(spark, dataset):
    from petalcast.plans import auction

    runs = auction_runs(dataset)
    expected = []
    for day in {v["day"] for v in runs.values()}:
        done = sorted((v for v in runs.values() if v["day"] == day and v["complete"]), key=lambda v: v["order"])
        if len(done) < 2:
            continue
        sides = []
        for run in (done[0], done[-1]):
            per_item = {}
            for p in run["pages"]:
                for it in p["items"] or []:
                    amt, qty = as_long(it.get("totAmt")), as_long(it.get("totQty"))
                    a, q = per_item.get(it.get("pumName"), (None, None))
                    per_item[it.get("pumName")] = (a if amt is None else (a or 0) + amt, q if qty is None else (q or 0) + qty)
            sides.append(per_item)
        for name in set(sides[0]) | set(sides[1]):
            fa, fq = sides[0].get(name, (None, None))
            la, lq = sides[1].get(name, (None, None))
            expected.append((as_date(day), name, fa, la, fq, lq, (la or 0) - (fa or 0)))
    df = auction.late_revision_impact(spark.read.parquet(os.path.join(data_dir(dataset), "auction_pages.parquet")))
    assert normalized([tuple(r) for r in df.collect()]) == normalized(expected)


def test_store_refresh_replaces_only_published_days_and_is_idempotent(spark, store_dir):
    from petalcast.plans import auction

    tables = data_dir("odd")
    lots = spark.read.parquet(os.path.join(tables, "auction_lots.parquet"))
    items = A.landed_auction_items(spark.read.parquet(os.path.join(tables, "auction_pages.parquet")))
    expected = normalized([tuple(r) for r in auction.refresh_store(lots, items).collect()])
    first = normalized([tuple(r) for r in auction.run_auction_store_refresh(spark, tables, store_dir).collect()])
    second = normalized([tuple(r) for r in auction.run_auction_store_refresh(spark, tables, store_dir).collect()])
    assert first == expected == second
    published_days = {r[0] for r in items.select("base_date").distinct().collect()}
    untouched = lots.where(~lots.saleDate.isin(list(published_days)) | lots.saleDate.isNull())
    assert untouched.count() + items.count() == len(first)


def nfc_name(v):
    import unicodedata

    return " ".join(unicodedata.normalize("NFC", v).split()) if isinstance(v, str) else None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_event_name_frequencies_match_plain_python(spark, dataset):
    from petalcast.plans import calendar

    groups = {}
    for r in pages("school_events", dataset):
        name = nfc_name(r["event_name"])
        if not name:
            continue
        g = groups.setdefault((r["landed_month"], name), [0, set()])
        g[0] += 1
        g[1].add(re.sub(r"^\s+|\s+$", "", r["school_code"]))
    expected = [(m, n, c, len(s)) for (m, n), (c, s) in groups.items()]
    df = calendar.event_name_frequencies(spark.read.parquet(os.path.join(data_dir(dataset), "school_events.parquet")))
    assert normalized([tuple(r) for r in df.collect()]) == normalized(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_variety_first_seen_matches_plain_python(spark, dataset):
    from petalcast.plans import sales

    groups = {}
    for r in pages("auction_lots", dataset):
        if r["saleDate"] is None or r["goodName"] is None:
            continue
        g = groups.setdefault((r["pumName"], nfc_name(r["goodName"])), [None, None, set(), 0])
        d = r["saleDate"]
        g[0] = d if g[0] is None or d < g[0] else g[0]
        g[1] = d if g[1] is None or d > g[1] else g[1]
        g[2].add(d)
        g[3] += 1
    expected = [(p, v, a, b, len(s), n) for (p, v), (a, b, s, n) in groups.items()]
    df = sales.variety_first_seen(spark.read.parquet(os.path.join(data_dir(dataset), "auction_lots.parquet")))
    assert normalized([tuple(r) for r in df.collect()]) == normalized(expected)
