"""Strict number parsing and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+$"
JSON_INTEGER = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c) -> Column:
    """An optional sign followed by digits that fit 64 bits, else NULL (``'3.0'`` and ``' 3'`` fail)."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def json_long(c) -> Column:
    """A JSON integer or a digit string read as text; anything else (decimals, words) is NULL."""
    c = _col(c)
    return F.when(c.rlike(JSON_INTEGER), c.try_cast("bigint"))


def decimal_double(c) -> Column:
    """A decimal number written as text, else NULL; never NaN or infinity."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_of_nonzero(num, den) -> Column:
    """``num / den``, NULL when either side is NULL or 0 (a price needs both sums)."""
    num, den = _col(num), _col(den)
    return F.when((num != 0) & (den != 0), ratio(num, den))


def ratio_or_fail(num, den, message: str) -> Column:
    """``num / den`` that fails the job when the divisor is exactly 0, whatever the ANSI setting."""
    den = _col(den)
    return F.when(den == 0, F.raise_error(F.lit(message))).otherwise(ratio(num, den))
