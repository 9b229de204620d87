"""Ranks of a table's rows by a distributed radix sort.

A key of whole numbers is read as digits, the least significant first. Each
pass is a stable counting sort over one digit: rows are counted for each digit
and block of neighbouring rows, running totals of these counts say where each
such cell begins in the new order, and a row's place in its cell completes its
destination. After the last digit the destinations are the ranks. No step
gathers more than one block of rows, however often a value repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huarache.llm.skew import written

DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20


def ranked(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``position``: 0, 1, 2... in ascending order of ``keys``, the first one leading.

    Keys are 64-bit whole numbers without nulls. Rows with equal keys stand in any
    order. A digit that all rows share costs no pass, so dense ids sort fast.
    """
    rows = written(rows.withColumn("position", F.monotonically_increasing_id()), "unsorted")
    for key in reversed(keys):
        # Two halves, so that no difference overflows.
        for half in (F.col(key).bitwiseAND(0xFFFFFFFF), F.shiftright(key, 32)):
            low, high = rows.agg(F.min(half), F.max(half)).first()
            for shift in range(0, (high - low).bit_length() if high is not None else 0, DIGIT_BITS):
                digit = F.shiftright(half - low, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
                rows = written(_sorted_by(rows, digit), "sorted")
    return rows


def _sorted_by(rows: DataFrame, digit: Column) -> DataFrame:
    """One stable pass: new positions by ``digit``, then by the old position."""
    dealt = rows.withColumn("digit", digit).withColumn("block", F.expr(f"position div {BLOCK_ROWS}"))
    cells = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
    earlier = lambda window: F.sum("n").over(window) - F.col("n")
    # One row for each value of a digit, at most 2**16.
    starts = cells.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", earlier(Window.orderBy("digit")).alias("start"))
    cells = cells.withColumn("before", earlier(Window.partitionBy("digit").orderBy("block"))).join(F.broadcast(starts), "digit").drop("n")
    place = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
    moved = dealt.withColumn("place", place).join(cells, ["digit", "block"])
    return moved.withColumn("position", F.col("start") + F.col("before") + F.col("place")).select(rows.columns)
