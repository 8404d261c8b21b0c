"""The event list beyond its monthly update: past versions, and a rebuild from the newest calendars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.functions.dates import month_key
from petalcast.plans import calendar
from petalcast.session import new_run_dir, read_table, spread, stored
from petalcast.sinks import store
from petalcast.sources import school as S

log = logging.getLogger(__name__)

VERSION_SCHEMA = "version string, event_date date, event_name string, event_count long"


def write_list_versions(events: DataFrame, counts: DataFrame, event_list: DataFrame, root: str, keep: int = 12) -> store.OwnVersions:
    """Write the event list as each landed month's run leaves it, and remove all but the newest ``keep``.

    A day enters the list once and stays as it entered, so one job finds the month since when each row is
    there, and a month's version holds the rows that are there by then.
    """
    new = stored(calendar.month_window_counts(events), "month-counts")
    rows = stored(calendar.list_with_entry(new, counts, event_list), "event-list")
    versions = store.OwnVersions(events.sparkSession, f"{root}/event_list_versions")
    for (month,) in new.select("landed_month").distinct().orderBy("landed_month").collect():
        there = rows.where(F.col("since").isNull() | (F.col("since") <= month)).drop("since")
        versions.write(there.withColumn("version", F.lit(month)).coalesce(1).sortWithinPartitions("event_date"), int(month.replace("-", "")))
    log.info("event list: removed versions %s", versions.keep_newest(keep))
    return versions


def read_list_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions that are there."""
    folder = f"{root}/event_list_versions"
    paths = [store.version_path(folder, v) for v in store.list_versions(spark, folder)]
    found = spark.read.schema(VERSION_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], VERSION_SCHEMA)
    return found.select("version", "event_date", "event_name", "event_count")


def run_event_list_versions(spark: SparkSession, tables_dir: str, store_dir: str | None = None, keep: int = 12) -> DataFrame:
    """Replay all monthly runs and keep the list's versions of the last ``keep`` months."""
    root = store_dir or new_run_dir(spark, "event-list")
    write_list_versions(read_table(spark, tables_dir, "school_events"), calendar.stored_counts(read_table(spark, tables_dir, "graduation_counts")),
                        calendar.stored_event_list(read_table(spark, tables_dir, "event_list")), root, keep)
    return read_list_versions(spark, root)


def newest_calendars(events: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Calendar rows, the months that they cover, and the months left out.

    A month of ``pages`` in which every school has a complete fetch takes its rows from there; one in which a
    school lacks it is left out, unless ``events`` (landed earlier) has the month.
    """
    month = F.concat_ws("-", F.substring("month6", 1, 4), F.substring("month6", 5, 2)).alias("landed_month")
    parsed = stored(S.parse_pages(spread(pages)), "parsed-school-pages")
    fetches = stored(S.kept_fetches(parsed), "school-fetches")
    incomplete = S.schools_without_complete_fetch(fetches).select(month).distinct()
    fetched = stored(fetches.select(month).distinct().join(incomplete, "landed_month", "left_anti"), "complete-months")
    rows = S.calendar_rows(parsed, S.latest_complete(fetches)).join(fetched, "landed_month", "left_semi").unionByName(
        events.select(*S.LANDED_COLUMNS).join(fetched, "landed_month", "left_anti"))
    covered = stored(fetched.union(calendar.landed_months(events)).distinct(), "covered-months")
    return rows, covered, incomplete.join(covered, "landed_month", "left_anti")


def rebuild_event_list(rows: DataFrame, covered: DataFrame, event_list: DataFrame) -> DataFrame:
    """``event_list`` with the graduation days of the ``covered`` months as ``rows`` count them now.

    Other events stay, and so do graduations in months that aren't covered.
    """
    graduation = F.coalesce(F.col("event_name") == calendar.GRADUATION, F.lit(False))
    kept = event_list.where(~graduation).unionByName(
        event_list.where(graduation).join(covered, month_key("event_date") == F.col("landed_month"), "left_anti"))
    counted = calendar.month_window_counts(rows, covered).select("date", F.col("new_count").alias("event_count"))
    return calendar.event_list_update(counted, kept)


def list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days that were added, removed or changed between two event lists of one row per day."""
    same = F.expr("b.event_name <=> a.event_name AND b.event_count <=> a.event_count")
    change = F.when(F.col("b.event_date").isNull(), "added").when(F.col("a.event_date").isNull(), "removed").when(~same, "changed")
    return before.alias("b").join(after.alias("a"), "event_date", "full").select(
        "event_date", change.alias("change"), F.col("b.event_name").alias("old_name"), F.col("b.event_count").alias("old_count"),
        F.col("a.event_name").alias("new_name"), F.col("a.event_count").alias("new_count")).where("change IS NOT NULL")


def run_event_list_rebuild(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the stored event list, and report its changes and the months left out."""
    root = store_dir or new_run_dir(spark, "event-list")
    rows, covered, left_out = newest_calendars(read_table(spark, tables_dir, "school_events"), read_table(spark, tables_dir, "school_schedule_pages"))
    before = stored(calendar.list_state(spark, tables_dir, root), "event-list")
    after = calendar.write_list_state(rebuild_event_list(rows, covered, before), root)
    nothing = spark.createDataFrame([], "date date, event_count long")
    changes = list_changes(calendar.event_list_update(nothing, before), after)
    for name, report in {"event_list_changes": changes, "months_left_out": left_out}.items():
        report, n_rows = store.counted(report)
        store.write_version(report, f"{root}/reports/{name}")
        log.info("%s: %d", name, n_rows())
    return after
