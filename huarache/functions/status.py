"""Purchase-order statuses: canonical spelling and tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huarache.schema import ORDER_STATUSES, PENDING


def canonical_status(col: Column | str, missing_as_pending: bool = True, keep_unknown: bool = False) -> Column:
    """The canonical spelling of a status written in any case with stray spaces.

    A missing status is the declared default, Pendiente (unless
    ``missing_as_pending`` is false).  A value that is none of the five
    statuses becomes missing, or keeps its trimmed text with
    ``keep_unknown``.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    expr = None
    for status in ORDER_STATUSES:
        cond = key == F.lit(status.lower())
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    expr = expr.otherwise(F.trim(c) if keep_unknown else F.lit(None))
    if missing_as_pending:
        expr = F.when(c.isNull(), F.lit(PENDING)).otherwise(expr)
    return expr


def is_known_status(col: Column | str) -> Column:
    """True when the trimmed, case-folded status is one of the five."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c)).isin([s.lower() for s in ORDER_STATUSES])


def is_pending(col: Column | str) -> Column:
    """Pending orders: status Pendiente in any case or spacing, or missing."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.lower(F.trim(c)) == F.lit(PENDING.lower()))
