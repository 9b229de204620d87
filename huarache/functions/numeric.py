"""Exact arithmetic helpers for ratios, percents and date gaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str | int) -> Column:
    if isinstance(col, Column):
        return col
    if isinstance(col, str):
        return F.col(col)
    return F.lit(col)


def round_half_away(num: Column | str | int, den: Column | str | int, scale: int = 2, precision: int = 30) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Both operands are whole numbers.  The quotient is found by integer
    arithmetic on decimals, so no intermediate rounding can move a value
    across a rounding boundary.  Missing when ``den`` is 0 or either side
    is missing.  Returns ``decimal(precision, scale)``.
    """
    n = _c(num).cast(T.DecimalType(38, 0))
    d = _c(den).cast(T.DecimalType(38, 0))
    a = F.abs(n)
    b = F.abs(d)
    x = a * F.lit(2 * 10**scale) + b
    y = b * F.lit(2)
    q = ((x - x % y) / y).cast(T.DecimalType(precision, 0))
    magnitude = (q * F.lit(Decimal(1).scaleb(-scale))).cast(T.DecimalType(precision, scale))
    negative = ((n < 0) & (d > 0)) | ((n > 0) & (d < 0))
    return F.when(d == 0, F.lit(None)).when(negative, -magnitude).otherwise(magnitude)


def pct_text(col: Column | str) -> Column:
    """A two-decimal number written as text with a percent sign, e.g. '12.50%'."""
    return F.concat(_c(col).cast(T.DecimalType(38, 2)).cast("string"), F.lit("%"))


def as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def days_between(as_of: str | dt.date, col: Column | str) -> Column:
    """Whole days from the date in ``col`` to ``as_of``."""
    return F.datediff(as_date(as_of), _c(col))


def date_after(as_of: str | dt.date, days: int) -> dt.date:
    """The earliest date whose gap to ``as_of`` is below ``days`` (as_of - d < days)."""
    base = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return base - dt.timedelta(days=days - 1)


def date_from(as_of: str | dt.date, days: int) -> dt.date:
    """The earliest date whose gap to ``as_of`` is at most ``days`` (as_of - d <= days)."""
    base = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return base - dt.timedelta(days=days)
