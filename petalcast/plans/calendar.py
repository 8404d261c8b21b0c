"""School calendars -> daily graduation counts -> the event list the marts read.

The monthly cycle: count graduation-ceremony entries of one landed month per day, zero-filled
over the run window, and merge them over the stored counts (new values win).  Then label the whole
count history as graduation events and add the days the stored event list lacks (stored rows win).
The catch-up form replays every landed month in one job.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.functions.dates import compact_date, month_window, to_py_date
from petalcast.functions.text import normalize_name, strip_ws
from petalcast.operators.merge import keep_first, merge_existing_wins, merge_new_wins
from petalcast.operators.spine import date_spine
from petalcast.session import new_run_dir, read_table, spread, stored
from petalcast.sinks import store
from petalcast.sources import school as S
from petalcast.sources.typed_load import (
    BAD_ROW_BUDGET,
    enforce_budget,
    event_list_checked,
    good_event_list,
    good_graduation_counts,
    graduation_counts_checked,
)

log = logging.getLogger(__name__)

GRADUATION = "졸업식"  # graduation ceremony
REHEARSAL = "예행연습"  # rehearsal
DEFAULT_RUN_DATE = "2023-02-01"


def graduation_event_detail(events: DataFrame) -> DataFrame:
    """Graduation-ceremony entries with a valid ``yyyyMMdd`` date, one row per entry."""
    return events.where(F.col("event_name").contains(GRADUATION)).select(
        "landed_month",
        strip_ws("office_code").alias("office_code"),
        strip_ws("school_code").alias("school_code"),
        compact_date("event_ymd").alias("event_date"),
        "event_name",
        F.col("event_name").contains(REHEARSAL).alias("rehearsal"),
    ).where(F.col("event_date").isNotNull())


def in_landed_month(detail: DataFrame) -> DataFrame:
    """Keep entries dated in the month their file was landed for."""
    return detail.where(F.date_format("event_date", "yyyy-MM") == F.col("landed_month"))


def month_counts(events: DataFrame, run_date) -> DataFrame:
    """Zero-filled daily graduation entries of the run month, from the run date to its month end."""
    d = to_py_date(run_date)
    start, end = month_window(d.isoformat())
    month = d.strftime("%Y-%m")
    detail = graduation_event_detail(events.where(F.col("landed_month") == month))
    counts = detail.groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    spine = date_spine(events.sparkSession, start, end)
    return spine.join(counts, "date", "left").select("date", F.coalesce("n", F.lit(0)).cast("bigint").alias("event_count"))


def stored_counts(graduation_counts_raw: DataFrame) -> DataFrame:
    """Valid stored counts with a date; a date stored twice keeps its larger count."""
    good = good_graduation_counts(graduation_counts_checked(graduation_counts_raw)).where(F.col("date").isNotNull())
    return keep_first(good, ["date"], [F.col("event_count").desc_nulls_last()])


def daily_graduation_counts(events: DataFrame, counts_state: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """New month counts merged over the stored counts; new rows win, even with 0."""
    return merge_new_wins(month_counts(events, run_date), counts_state, ["date"]).select("date", "event_count")


def stored_event_list(event_list_raw: DataFrame) -> DataFrame:
    """Valid stored event list rows with a date."""
    return good_event_list(event_list_checked(event_list_raw)).where(F.col("event_date").isNotNull())


def event_list_update(counts: DataFrame, list_state: DataFrame) -> DataFrame:
    """Label counts as graduation events and add the days ``list_state`` lacks; stored rows win.

    Rows whose count is not positive leave both sides first.  Among stored rows of one date the
    smallest name (code-point order, NULL last) wins, then the larger count.
    """
    new = counts.select(F.col("date").alias("event_date"), F.lit(GRADUATION).alias("event_name"), "event_count")
    positive = "event_count > 0"
    merged = merge_existing_wins(
        list_state.where(positive), new.where(positive), ["event_date"],
        ties=[F.col("event_name").asc_nulls_last(), F.col("event_count").desc()],
    )
    return merged.select("event_date", "event_name", "event_count")


def landed_months(events: DataFrame) -> DataFrame:
    """Distinct landed months of the calendar rows."""
    return events.select("landed_month").distinct()


def month_window_counts(events: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Per landed month (or each of ``months``): zero-filled graduation entries for every day of that month.

    A month's run uses the 1st of the month as run date, so its window is the whole month; an
    entry counts only in the month it was landed for.
    """
    months = (months if months is not None else landed_months(events)).where(F.col("landed_month").rlike(r"^[0-9]{4}-[0-9]{2}$"))
    first_day = F.to_date(F.concat("landed_month", F.lit("-01")))
    window = months.select("landed_month", F.explode(F.sequence(first_day, F.last_day(first_day), F.expr("interval 1 day"))).alias("date"))
    detail = in_landed_month(graduation_event_detail(events))
    counted = detail.groupBy("landed_month", F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    return (window.join(counted, ["landed_month", "date"], "left")
            .select("landed_month", "date", F.coalesce("n", F.lit(0)).cast("bigint").alias("new_count")))


def fold_months(new: DataFrame, counts_state: DataFrame, list_state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The effect of running every month of ``new`` in ascending order, computed in one job.

    Month M's run rewrites exactly the days of M and windows of distinct months do not overlap,
    so the final counts are the stored counts with each month's days replaced.  Because stored
    event-list rows win, a day enters the list at the first run in which its count is positive,
    with that run's count: days of the first month take their new counts; other days take the
    stored count if positive, else their own month's new count.
    """
    final_counts = merge_new_wins(new.select("date", F.col("new_count").alias("event_count")), counts_state, ["date"])
    return final_counts.select("date", "event_count"), list_with_entry(new, counts_state, list_state).drop("since")


def list_with_entry(new: DataFrame, counts_state: DataFrame, list_state: DataFrame) -> DataFrame:
    """The event list after all months of ``new``, with the month ``since`` whose run added each row; NULL for
    rows that were stored before."""
    first_month = new.agg(F.min("landed_month")).first()[0]  # one scalar reaches the driver
    days = new.join(counts_state.select("date", F.col("event_count").alias("stored_count")), "date", "full")
    entered = F.when(F.col("landed_month") == F.lit(first_month), F.col("new_count")).when(
        F.col("stored_count") > 0, F.col("stored_count")).otherwise(F.col("new_count"))
    since = F.when(F.col("stored_count") > 0, F.lit(first_month)).otherwise(F.coalesce("landed_month", F.lit(first_month)))
    new_events = days.where(F.lit(first_month is not None)).select(
        F.col("date").alias("event_date"), F.lit(GRADUATION).alias("event_name"), entered.alias("event_count"), since.alias("since"))
    positive = "event_count > 0"
    return merge_existing_wins(
        list_state.where(positive).withColumn("since", F.lit(None).cast("string")), new_events.where(positive), ["event_date"],
        ties=[F.col("event_name").asc_nulls_last(), F.col("event_count").desc()],
    ).select("event_date", "event_name", "event_count", "since")


def backfill(events: DataFrame, counts_state: DataFrame, list_state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every landed month replayed in order (as catch-up runs would), in one job."""
    return fold_months(month_window_counts(events), counts_state, list_state)


def month_starts(events: DataFrame) -> list[dt.date]:
    """The landed months as run dates (driver-side list of month keys only)."""
    rows = landed_months(events).orderBy("landed_month").collect()
    return [dt.date.fromisoformat(r[0] + "-01") for r in rows if r[0]]


def replay_month_by_month(spark: SparkSession, events: DataFrame, counts_state: DataFrame, list_state: DataFrame):
    """Reference form of the catch-up: one monthly run after another (used to check ``backfill``)."""
    counts, events_list = counts_state, list_state
    for run in month_starts(events):
        counts = daily_graduation_counts(events, counts, run)
        events_list = event_list_update(counts, events_list)
    return counts, events_list


# Graduation analytics ---------------------------------------------------------------------------

def graduation_counts_by_office(events: DataFrame) -> DataFrame:
    """Graduation entries per education office and day (entries and distinct schools), for entries in
    their landed month.
    """
    detail = in_landed_month(graduation_event_detail(events))
    return detail.groupBy("office_code", "event_date").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("school_code").alias("schools"))


def graduation_peak_days(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the most graduation entries (ties: earlier day first)."""
    from pyspark.sql import Window

    per_day = in_landed_month(graduation_event_detail(events)).groupBy("event_date").agg(F.count(F.lit(1)).alias("entries"))
    order = [F.col("entries").desc(), F.col("event_date").asc()]
    top = per_day.orderBy(*order).limit(k)  # planned as a per-partition top-k, then a merge of k rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "event_date", "entries")


def event_name_frequencies(events: DataFrame) -> DataFrame:
    """Per landed month and normalised event name: entries and distinct schools.

    Rows are reduced to (month, raw name, school) counts first; only distinct raw names go
    through the normaliser.
    """
    base = events.where(F.col("event_name").isNotNull()).select(
        "landed_month", "event_name", strip_ws("school_code").alias("school"))
    reduced = base.groupBy("landed_month", "event_name", "school").agg(F.count(F.lit(1)).alias("n"))
    names = base.select("event_name").distinct().select("event_name", normalize_name("event_name").alias("name"))
    joined = reduced.join(names, "event_name").where(F.col("name").isNotNull() & (F.col("name") != ""))
    return joined.groupBy("landed_month", "name").agg(F.sum("n").alias("entries"), F.countDistinct("school").alias("schools"))


def school_level_graduation_dates(events: DataFrame) -> DataFrame:
    """Per school level and academic year: schools with a graduation (rehearsals excluded), first and
    last date, and schools graduating in January.
    """
    kept = events.where(F.col("event_name").contains(GRADUATION) & ~F.col("event_name").contains(REHEARSAL)).select(
        "school_level", "academic_year", strip_ws("school_code").alias("school"), compact_date("event_ymd").alias("d"),
    ).where(F.col("d").isNotNull())
    return kept.groupBy("school_level", "academic_year").agg(
        F.countDistinct("school").alias("schools"), F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.countDistinct(F.when(F.month("d") == 1, F.col("school"))).alias("jan_schools"))


def graduation_price_lift(events: DataFrame, lots: DataFrame, days: int = 7, lag_days: int = 28) -> DataFrame:
    """Per education office and year: its peak graduation day (most ceremony entries, rehearsals
    excluded, ties to the earlier day) and, per item, the weighted unit price in the ``2*days``
    days around it versus the same weekdays ``lag_days`` earlier.

    Peaks are few (offices x years); each is expanded to its calendar days and equi-joined with
    the per-(day, item) sales aggregate.
    """
    from pyspark.sql import Window

    from petalcast.functions.numbers import ratio

    detail = in_landed_month(graduation_event_detail(events)).where(~F.col("rehearsal"))
    per_day = detail.groupBy("office_code", F.year("event_date").alias("year"), "event_date").agg(
        F.count(F.lit(1)).alias("peak_entries"))
    w = Window.partitionBy("office_code", "year").orderBy(F.col("peak_entries").desc(), F.col("event_date").asc())
    peaks = per_day.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "office_code", "year", F.col("event_date").alias("peak_date"), "peak_entries")
    offsets = F.sequence(F.lit(-days), F.lit(days - 1))
    season = peaks.select("*", F.explode(offsets).alias("off")).select(
        "*", F.date_add("peak_date", F.col("off")).alias("date"), F.lit(True).alias("in_season"))
    baseline = peaks.select("*", F.explode(offsets).alias("off")).select(
        "*", F.date_add("peak_date", F.col("off") - lag_days).alias("date"), F.lit(False).alias("in_season"))
    windows = season.unionByName(baseline)
    sales = lots.where(F.col("saleDate").isNotNull()).groupBy(F.col("saleDate").alias("date"), F.col("pumName").alias("pum_name")).agg(
        F.sum("totAmt").alias("amt"), F.sum("totQty").alias("qty"))
    j = windows.join(sales, "date")
    g = j.groupBy("office_code", "year", "peak_date", "peak_entries", "pum_name").agg(
        F.sum(F.when(F.col("in_season"), F.col("amt"))).alias("sa"), F.sum(F.when(F.col("in_season"), F.col("qty"))).alias("sq"),
        F.sum(F.when(~F.col("in_season"), F.col("amt"))).alias("ba"), F.sum(F.when(~F.col("in_season"), F.col("qty"))).alias("bq"))
    out = g.select("office_code", F.col("year").cast("int"), "peak_date", "peak_entries", "pum_name",
                   ratio("sa", "sq").alias("season_price"), ratio("ba", "bq").alias("baseline_price"))
    return out.withColumn("lift", ratio("season_price", "baseline_price") - F.lit(1.0))


# Jobs ---------------------------------------------------------------------------------------------

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "school_events")


def _root(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or new_run_dir(spark, "calendar")


def counts_state(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Latest written graduation-count state, or the stored table when nothing was written yet."""
    latest = store.read_latest(spark, f"{root}/state/graduation_counts")
    return latest if latest is not None else stored_counts(read_table(spark, tables_dir, "graduation_counts"))


def list_state(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Latest written event-list state, or the valid stored event list when nothing was written yet."""
    latest = store.read_latest(spark, f"{root}/state/event_list")
    return latest if latest is not None else stored_event_list(read_table(spark, tables_dir, "event_list"))


def write_counts_state(df: DataFrame, root: str) -> DataFrame:
    """Write graduation counts as a new state version and return it."""
    return df.sparkSession.read.parquet(store.write_version(df, f"{root}/state/graduation_counts"))


def write_list_state(df: DataFrame, root: str) -> DataFrame:
    """Write the event list, sorted by date, as a new state version and return it."""
    return df.sparkSession.read.parquet(store.write_version(df.orderBy("event_date"), f"{root}/state/event_list"))


def run_graduation_event_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every graduation-ceremony entry with a valid date: trimmed codes, parsed date, exact name and a
    rehearsal flag.
    """
    return graduation_event_detail(_events(spark, tables_dir))


def run_graduation_counts_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily graduation entries per education office, the regional breakdown of the counts."""
    return graduation_counts_by_office(_events(spark, tables_dir))


def run_graduation_peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten days with the most graduation entries across all landed calendars."""
    return graduation_peak_days(_events(spark, tables_dir))


def run_event_name_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed month and normalised event name: entries and distinct schools."""
    return event_name_frequencies(_events(spark, tables_dir))


def run_school_level_graduation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of graduation dates per school level and academic year."""
    return school_level_graduation_dates(_events(spark, tables_dir))


class MonthNotLanded(RuntimeError):
    """The run month was never landed, so counting it would zero out stored days."""


def landed_month(spark: SparkSession, tables_dir: str, root: str, run_date) -> DataFrame:
    """Calendar rows of the run month: those that the landing job stored under ``root``, which may be
    none, or else the table's.

    Fails with ``MonthNotLanded`` when neither has the month.
    """
    month = to_py_date(run_date).strftime("%Y-%m")
    path = f"{root}/landed_school_events/landed_month={month}"
    if store.exists(spark, path):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in S.EVENT_COLUMNS])
        landed = spark.read.schema(schema).parquet(path)
        if landed.inputFiles():  # a month without entries still has a file; a write cut short has none
            return landed.withColumn("landed_month", F.lit(month))
    events = _events(spark, tables_dir).where(F.col("landed_month") == month)
    if events.isEmpty():
        raise MonthNotLanded(f"the school calendar of {month} was not landed")
    return events


def run_daily_graduation_counts(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                                run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Count one landed month and merge it over the count state, written as a new version.

    A month landed without entries counts as zeros; one that was never landed is an error.
    """
    root = _root(spark, store_dir)
    events = landed_month(spark, tables_dir, root, run_date)
    merged = daily_graduation_counts(events, counts_state(spark, tables_dir, root), run_date)
    return write_counts_state(merged, root)


def run_event_list_update(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Monthly count, then the event list update over the list state; both states versioned."""
    root = _root(spark, store_dir)
    counts = run_daily_graduation_counts(spark, tables_dir, root, run_date)
    return write_list_state(event_list_update(counts, list_state(spark, tables_dir, root)), root)


def run_calendar_history_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """All landed months replayed in order, in one job; final counts and list are written."""
    root = _root(spark, store_dir)
    counts, event_rows = backfill(_events(spark, tables_dir), counts_state(spark, tables_dir, root), list_state(spark, tables_dir, root))
    write_counts_state(counts, root)
    return write_list_state(event_rows, root)


def _typed_load(spark: SparkSession, checked: DataFrame, good: DataFrame, root: str, name: str, budget: int) -> DataFrame:
    """Count bad rows first, fail above the budget, then write the typed table as a new version."""
    checked = checked.cache()
    try:
        enforce_budget(checked, budget, name)
        table, n_rows = store.counted(good)
        path = store.write_version(table, f"{root}/tables/{name}")
    finally:
        checked.unpersist()
    log.info("%s: loaded %d rows", name, n_rows())
    return spark.read.parquet(path)


def run_load_event_list(spark: SparkSession, tables_dir: str, store_dir: str | None = None, budget: int = BAD_ROW_BUDGET) -> DataFrame:
    """Typed event list (date, name, count) under the bad-row budget; the table is replaced only after
    validation.
    """
    checked = event_list_checked(read_table(spark, tables_dir, "event_list"))
    return _typed_load(spark, checked, good_event_list(checked), _root(spark, store_dir), "event_list", budget)


def run_load_graduation_counts(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                               budget: int = BAD_ROW_BUDGET) -> DataFrame:
    """Typed graduation counts (date, count) under the bad-row budget; the table is replaced only after
    validation.
    """
    checked = graduation_counts_checked(read_table(spark, tables_dir, "graduation_counts"))
    return _typed_load(spark, checked, good_graduation_counts(checked), _root(spark, store_dir), "graduation_counts", budget)


def run_school_fetch_plan(spark: SparkSession, tables_dir: str, run_date="2024-02-01") -> DataFrame:
    """The calendar requests of one run month: one per listed school, from the run date to the month's end."""
    return S.fetch_plan(read_table(spark, tables_dir, "school_codes"), to_py_date(run_date).isoformat())


def month_pages(pages: DataFrame, month: str | None = None) -> DataFrame:
    """Responses of one month (``yyyy-MM``, matched on the request's start day), or all."""
    if month is None:
        return pages
    return pages.where(F.substring("from_ymd", 1, 6) == month.replace("-", ""))


def rows_of_parsed(parsed: DataFrame) -> DataFrame:
    """Landed rows of the kept fetches; fails if any school lacks a complete fetch, and the error
    names the first of those schools and the table that lists them all."""
    fetches = S.kept_fetches(parsed)
    missing = stored(S.schools_without_complete_fetch(fetches), "schools-without-fetch")
    if count := missing.count():
        named = ", ".join(f"{r.office_code}/{r.school_code} in {r.month6}" for r in missing.orderBy(*missing.columns).take(10))
        raise RuntimeError(f"no complete fetch for school-months ({count}): {named}; all are listed in {missing.inputFiles()[0].rpartition('/')[0]}")
    return S.calendar_rows(parsed, S.latest_complete(fetches))


def school_month_rows(pages: DataFrame, month: str | None = None) -> DataFrame:
    """Landed rows of the kept fetches (one month when ``month`` is ``yyyy-MM``); fails if a
    school has no complete fetch."""
    return rows_of_parsed(S.parse_pages(spread(month_pages(pages, month))))


def run_ingest_school_schedule(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month: str = "2024-02") -> DataFrame:
    """Land one month of school responses, replacing the month partition even with zero rows."""
    return land_school_frame(read_table(spark, tables_dir, "school_schedule_pages"), _root(spark, store_dir), month)


def land_school_frame(raw_pages: DataFrame, root: str, month: str) -> DataFrame:
    """Land one month of school responses given as a DataFrame (recorded, or just fetched by
    ``sources.http.fetch_school_pages``), replacing the month partition even with zero rows."""
    spark = raw_pages.sparkSession
    # store the responses once: a recomputed partition then re-reads storage, never the API
    raw_path = store.write_version(month_pages(raw_pages, month), f"{root}/raw_school_pages/month={month}")
    pages = spark.read.parquet(raw_path)
    parsed = S.parse_pages(spread(pages)).persist(StorageLevel.MEMORY_AND_DISK)  # read by two branches
    try:
        rows, n_rows = store.counted(rows_of_parsed(parsed))
        path = store.replace_partition(rows, f"{root}/landed_school_events", "landed_month", month)
    finally:
        parsed.unpersist()
    log.info("school calendar %s: landed %d rows", month, n_rows())
    return spark.read.parquet(path).select(F.lit(month).alias("landed_month"), *S.EVENT_COLUMNS)


def run_school_schedule_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every month of responses in one job, one landed partition per month; a month whose current fetches
    have no rows is emptied."""
    root = _root(spark, store_dir)
    parsed = S.parse_pages(spread(read_table(spark, tables_dir, "school_schedule_pages"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = rows_of_parsed(parsed)
        folder = f"{root}/landed_school_events"
        store.replace_partitions(rows, folder, ["landed_month"])
        months = parsed.select(F.concat_ws("-", F.substring("from_ymd", 1, 4), F.substring("from_ymd", 5, 2)).alias("landed_month")).distinct()
        for (month,) in months.join(rows.select("landed_month").distinct(), "landed_month", "left_anti").collect():
            store.replace_partition(rows.limit(0), folder, "landed_month", month)
    finally:
        parsed.unpersist()
    schema = T.StructType([T.StructField(c, T.StringType()) for c in S.LANDED_COLUMNS])
    return spark.read.schema(schema).parquet(folder).select(*S.LANDED_COLUMNS)


def school_schedule_changes(parsed: DataFrame) -> DataFrame:
    """Entries that a school's month gained or lost from one complete fetch to the next.

    Each fetch counts its own entries up and those of the fetch before it down; what does not cancel out
    has changed.
    """
    order = Window.partitionBy("month6", "office_code", "school_code").orderBy("max_fetched_at", "fetch_id")
    fetches = S.kept_fetches(parsed).where("complete").select(
        "month6", "office_code", "school_code", "fetch_id", F.lag("fetch_id").over(order).alias("earlier"))
    compared = fetches.where("earlier IS NOT NULL")
    sides = compared.select("*", F.explode(F.array(
        F.struct(F.col("fetch_id").alias("source"), F.lit(1).alias("sign")),
        F.struct(F.col("earlier").alias("source"), F.lit(-1).alias("sign")))).alias("side"))
    rows = parsed.select(F.col("fetch_id").alias("source"), F.explode_outer(F.when(F.col("good"), F.col("rows"))).alias("r")).where(
        F.col("r").isNotNull()).groupBy("source", F.col("r.AA_YMD").alias("event_ymd"), F.col("r.EVENT_NM").alias("event_name")).count()
    changed = sides.select("month6", "office_code", "school_code", "fetch_id", "side.*").join(rows, "source").groupBy(
        "month6", "office_code", "school_code", "fetch_id", "event_ymd", "event_name").agg(
        F.sum(F.col("sign") * F.col("count")).alias("n")).where("n <> 0")
    return changed.select(
        F.concat_ws("-", F.substring("month6", 1, 4), F.substring("month6", 5, 2)).alias("month"), "office_code", "school_code",
        "fetch_id", "event_ymd", "event_name", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))


def run_school_schedule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log moved and cancelled calendar entries, which the stored event list never hears of."""
    parsed = S.parse_pages(spread(read_table(spark, tables_dir, "school_schedule_pages")))
    return school_schedule_changes(stored(parsed, "parsed-school-pages"))


def run_monthly_calendar_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                                 run_date="2024-02-01") -> DataFrame:
    """Land the month, recount graduations from the landed rows, update the event list, then
    replace the typed event table after validation.  Steps run in this order."""
    root = _root(spark, store_dir)
    d = to_py_date(run_date)
    with store.exclusive(spark, f"{root}/_monthly_calendar_refresh.lock"):
        landed = run_ingest_school_schedule(spark, tables_dir, root, d.strftime("%Y-%m"))
        counts = write_counts_state(daily_graduation_counts(landed, counts_state(spark, tables_dir, root), d), root)
        new_list = write_list_state(event_list_update(counts, list_state(spark, tables_dir, root)), root)
        validate_event_list(new_list)
        store.write_version(new_list, f"{root}/tables/event_list")
    return new_list


def validate_event_list(events: DataFrame) -> None:
    """The typed event table's invariants: a date on every row, one row per date, positive counts."""
    bad = events.agg(
        F.sum(F.when(F.col("event_date").isNull(), 1).otherwise(0)).alias("no_date"),
        (F.count(F.lit(1)) - F.countDistinct("event_date")).alias("repeated"),
        F.sum(F.when(~(F.col("event_count") > 0), 1).otherwise(0)).alias("not_positive"),
    ).first()
    problems = {k: v for k, v in bad.asDict().items() if v}
    if problems:
        raise ValueError(f"event list fails validation, table not replaced: {problems}")


def run_graduation_price_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item prices around each office's peak graduation day versus four weeks earlier."""
    return graduation_price_lift(_events(spark, tables_dir), read_table(spark, tables_dir, "auction_lots"))
