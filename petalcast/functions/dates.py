"""Date parsing and calendar arithmetic as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` strictly: no time part, no short fields, NULL when invalid."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def compact_date(c) -> Column:
    """Parse ``yyyyMMdd`` strictly (exactly eight digits forming a real day), NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def format_compact(c) -> Column:
    """Render a date as ``yyyyMMdd``."""
    return F.date_format(_col(c), "yyyyMMdd")


def month_key(c) -> Column:
    """``yyyy-MM`` of a date column."""
    return F.date_format(_col(c), "yyyy-MM")


def month_window(run_date) -> tuple[Column, Column]:
    """The window a monthly run covers: from the run date itself to the last day of its month."""
    d = F.to_date(F.lit(str(run_date))) if not isinstance(run_date, Column) else run_date
    return d, F.last_day(d)


def previous_day(as_of) -> Column:
    """The day before ``as_of`` (real calendar arithmetic, so the 1st of a month works)."""
    d = F.to_date(F.lit(str(as_of))) if not isinstance(as_of, Column) else as_of
    return F.date_sub(d, 1)


def inclusive_day_count(start, end) -> Column:
    """Number of days from ``start`` to ``end``, both included."""
    return F.datediff(_col(end), _col(start)) + F.lit(1)


def to_py_date(value) -> dt.date:
    """Accept a date, ``yyyy-MM-dd`` or ``yyyyMMdd`` run parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    s = str(value)
    if len(s) == 8 and s.isdigit():
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    return dt.date.fromisoformat(s[:10])
