"""Global numbering and ranking without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  These
helpers instead cut the ordering column into ranges at approximate
quantiles (a small summary computed by a distributed job), count rows per
range, turn the counts into range offsets on a table of at most a few
thousand rows, and number rows inside each range with a window partitioned
by the range.  Every range is a contiguous, roughly equal slice of the
order, so the work spreads evenly over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huarache.operators.partitions import spread, tasks_for

_RANGE = "_range"
HOT_SHARE = 200


def _range_count(df: DataFrame, buckets: int | None, rows: int) -> int:
    """Ranges per shuffle partition: several, so hashing ranges to partitions stays even."""
    if buckets:
        return buckets
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return 4 * max(1, partitions, spark.sparkContext.defaultParallelism, tasks_for(rows))


def _with_range(df: DataFrame, col: str, buckets: int | None, sample: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """Add the range number of ``col``: a missing value is in the first.

    Cut points are approximate quantiles of ``col`` in ``sample`` (default
    ``df``).  Any cut points give a correct numbering; quantiles of a cheap
    source with the same distribution (a one-column scan of the raw table)
    keep the ranges even without computing ``df`` twice.
    """
    n = _range_count(df, buckets, rows)
    value = F.col(col).cast("double")
    if n == 1:
        return df.withColumn(_RANGE, F.lit(0))
    probe = (df if sample is None else sample).select(value.alias("_v"))
    cuts = probe.approxQuantile("_v", [i / n for i in range(1, n)], 1.0 / (4 * n))
    cuts = sorted(set(c for c in cuts if c is not None))
    if not cuts:
        return df.withColumn(_RANGE, F.lit(0))

    splits = [float("-inf")] + cuts + [float("inf")]
    staged = df.withColumn("_rv", F.coalesce(value, F.lit(float("-inf"))))
    out = Bucketizer(splits=splits, inputCol="_rv", outputCol="_rb").transform(staged)
    return out.withColumn(_RANGE, F.col("_rb").cast("int")).drop("_rv", "_rb")


def _offsets(ranged: DataFrame, weight: Column, descending: bool) -> DataFrame:
    """Per range: the total weight of all earlier ranges in the order."""
    totals = ranged.groupBy(_RANGE).agg(F.sum(weight).alias("_w"))
    order = F.col(_RANGE).desc() if descending else F.col(_RANGE).asc()
    # At most one row per range: a small table by construction.
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_RANGE, F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))


def consecutive_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    start: int = 1,
    buckets: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` without gaps in the order of ``order_cols``.

    The order must be total (no two rows equal on ``order_cols``) for the
    numbering to be reproducible.  The first order column must be numeric;
    ``sample`` may supply it more cheaply than ``df`` for choosing ranges; its
    rows also tell how many tasks the numbering needs.
    """
    first = order_cols[0]
    rows = 0 if sample is None else sample.count()
    ranged = _with_range(df, first, buckets, sample, rows)
    offsets = _offsets(ranged, F.lit(1), descending=False)
    within = Window.partitionBy(_RANGE).orderBy(*[F.col(c) for c in order_cols])
    return (
        spread(ranged, _RANGE, rows=rows)
        .join(F.broadcast(offsets), _RANGE)
        .withColumn(id_col, F.lit(start) + F.col("_offset") + F.row_number().over(within) - 1)
        .drop(_RANGE, "_offset")
    )


def rank_by(df: DataFrame, value_col: str, rank_col: str, descending: bool = True, buckets: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a strictly better value.

    Equal values are first collapsed into one row with their count, so a
    value shared by a third of the rows costs no more than any other.
    Rows with a missing value rank after all others (they are counted last).
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _with_range(hist, value_col, buckets)
    last_range = F.lit(-1) if descending else F.lit(1 << 30)
    ranged = ranged.withColumn(_RANGE, F.when(F.col(value_col).isNull(), last_range).otherwise(F.col(_RANGE)))
    offsets = _offsets(ranged, F.col("_n"), descending)
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    within = Window.partitionBy(_RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        ranged.join(F.broadcast(offsets), _RANGE)
        .select(
            value_col,
            (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias(rank_col),
        )
    )
    # A value held by more than one HOT_SHARE-th of the rows would fill one partition of the join.
    # There are fewer than HOT_SHARE of them, so they are broadcast, and their rows are spread over all partitions.
    total = hist.agg(F.sum("_n").alias("_total"))
    hot = hist.crossJoin(F.broadcast(total)).where(F.col("_n") * HOT_SHARE > F.col("_total")).select(value_col)
    hot_ranks = ranks.join(F.broadcast(hot), ranks[value_col].eqNullSafe(hot[value_col]), "left_semi")
    hot_ranks = F.broadcast(hot_ranks.select(F.col(value_col).alias("_hot"), F.col(rank_col).alias("_hot_rank")))
    ranks = ranks.select(F.col(value_col).alias("_value"), rank_col, F.lit(0).alias("_to"))
    spread = F.when(F.col("_hot_rank").isNotNull(), 1 + F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20))).otherwise(0)
    rows = df.join(hot_ranks, df[value_col].eqNullSafe(F.col("_hot")), "left").withColumn("_from", spread)
    found = rows.join(ranks, F.col(value_col).eqNullSafe(F.col("_value")) & (F.col("_from") == F.col("_to")), "left")
    return found.select(*df.columns, F.coalesce("_hot_rank", rank_col).alias(rank_col))
