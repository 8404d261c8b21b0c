"""Typed loads of stored text tables under a bad-row budget.

Each field is checked with a strict rule (``yyyy-MM-dd`` dates, an optional sign followed by
digits for integers); NULL or empty fields are valid NULLs.  Bad rows are counted *before* any
table is replaced: more than the budget fails the load and keeps the previous table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalcast.functions.dates import iso_date
from petalcast.functions.numbers import strict_long

BAD_ROW_BUDGET = 10


class BadRowBudgetExceeded(RuntimeError):
    """More rows failed typing than the load allows."""


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _date_reason(c: Column) -> Column:
    return F.when(~_blank(c) & iso_date(c).isNull(), F.lit("bad_date"))


def _count_reason(c: Column) -> Column:
    return F.when(~_blank(c) & strict_long(c).isNull(), F.lit("bad_count"))


def _typed(c: Column, parse) -> Column:
    return F.when(~_blank(c), parse(c))


def _reasons(*reasons: Column) -> Column:
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def event_list_checked(raw: DataFrame) -> DataFrame:
    """Stored event list with typed columns and the list of reasons a row is bad."""
    d, n, c = F.col("event_date"), F.col("event_name"), F.col("event_count")
    return raw.select(
        d.alias("raw_event_date"), n.alias("event_name"), c.alias("raw_event_count"),
        _typed(d, iso_date).alias("event_date"),
        _typed(c, strict_long).alias("event_count"),
        _reasons(_date_reason(d), _count_reason(c)).alias("reasons"),
    )


def graduation_counts_checked(raw: DataFrame) -> DataFrame:
    """Stored graduation counts with typed columns and the reasons a row is bad."""
    d, c = F.col("date"), F.col("event_count")
    return raw.select(
        d.alias("raw_date"), c.alias("raw_event_count"),
        _typed(d, iso_date).alias("date"),
        _typed(c, strict_long).alias("event_count"),
        _reasons(_date_reason(d), _count_reason(c)).alias("reasons"),
    )


def good_event_list(checked: DataFrame) -> DataFrame:
    """Rows of the checked event list that type cleanly."""
    return checked.where(F.size("reasons") == 0).select("event_date", "event_name", "event_count")


def good_graduation_counts(checked: DataFrame) -> DataFrame:
    """Rows of the checked graduation counts that type cleanly."""
    return checked.where(F.size("reasons") == 0).select("date", "event_count")


def event_list_rejects(checked: DataFrame) -> DataFrame:
    """Event-list rows that fail typing, as stored, with their reasons."""
    return checked.where(F.size("reasons") > 0).select(
        F.col("raw_event_date").alias("event_date"), "event_name",
        F.col("raw_event_count").alias("event_count"), "reasons",
    )


def graduation_counts_rejects(checked: DataFrame) -> DataFrame:
    """Graduation-count rows that fail typing, as stored, with their reasons."""
    return checked.where(F.size("reasons") > 0).select(
        F.col("raw_date").alias("date"), F.col("raw_event_count").alias("event_count"), "reasons",
    )


def enforce_budget(checked: DataFrame, budget: int = BAD_ROW_BUDGET, what: str = "load") -> int:
    """Count bad rows (one aggregate) and fail when there are more than ``budget``."""
    bad = checked.where(F.size("reasons") > 0).count()
    if bad > budget:
        raise BadRowBudgetExceeded(f"{what}: {bad} bad rows exceed the budget of {budget}")
    return bad
