"""Lookups that hold when one key has a large share of the rows.

Plain joins leave this to Spark: sides below its broadcast limit are not
shuffled, and adaptive execution splits the partition of a frequent key. These
helpers are for lookups in tables of any size, where the keys are known to
be uneven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.operators.partitions import spread


def hot_keys(rows: DataFrame, key: str, share: int = 200) -> list:
    """The keys with more than one ``share``-th of the rows each; there are fewer than ``share``."""
    total = rows.count()
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counted.where((F.col("count") > 1) & (F.col("count") * share > total)).collect()]


def lookup(rows: DataFrame, table: DataFrame, key: str, hot: list, count: int = 0) -> DataFrame:
    """Left join of ``rows`` with the one row that ``table``, of any size, has for each ``key``.

    A key in ``hot`` would fill one shuffle partition, so those few rows of
    ``table`` are broadcast and only the other rows are shuffled. ``count`` is about
    the number of rows, if there may be more than the session's partitions hold.
    """
    if count:
        table = spread(table, key, rows=count)  # the larger number of partitions counts for both sides
    if not hot:
        return rows.join(table, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return (
        rows.where(is_hot)
        .join(F.broadcast(table.where(is_hot)), key, "left")
        .unionByName(rows.where(~is_hot).join(table, key, "left"))
    )
