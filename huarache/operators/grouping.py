"""Aggregate shapes used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_distinct_join(order_col: str, value_col: str, sep: str) -> Column:
    """Distinct values of ``value_col`` ordered by ``order_col``, joined by ``sep``.

    An aggregate expression.  Each group's list is bounded by the distinct
    (order, value) pairs it holds, so use it only where that is small.
    """
    pairs = F.array_sort(F.collect_set(F.struct(F.col(order_col).alias("k"), F.col(value_col).alias("v"))))
    return F.array_join(F.array_distinct(F.transform(pairs, lambda p: p["v"])), sep)


def sorted_struct_list(*cols: str) -> Column:
    """All ``(cols...)`` tuples of a group, repeats kept, sorted field by field."""
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols])))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    The filter on ``row_number`` lets Spark cut each group to ``k`` rows on
    the map side before the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def best_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest of their group (ties kept).

    The maxima are aggregated first and joined back, so no group is ever
    gathered into one task.
    """
    maxima = df.groupBy(*keys).agg(F.max(measure).alias("_best"))
    return df.join(maxima, list(keys)).filter(F.col(measure) == F.col("_best")).drop("_best")
