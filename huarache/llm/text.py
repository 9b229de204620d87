"""Words of a text as column expressions.

A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, return), the
same ones that ``bytes.split()`` splits at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def id_text(column: str) -> Column:
    """A 64-bit id as text, for the way through pandas, which keeps nullable integers as inexact floats."""
    return F.col(column).cast("long").cast("string").alias(column)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
