"""As-of joins: the last change before a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, changes: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``asked`` with ``value``: the largest one that ``changes`` has for its ``key`` strictly before its ``at``.

    Give changes a value that rises with time, such as a struct that begins
    with their number. Changes and moments are merged into one ordered stream
    in which the largest value so far is carried forward, so the work is
    linear in both, however many moments follow a change. Each day of a key is a
    stream of its own that begins with the largest value of the days before.
    Moments before the first change, missing ones and those of a missing key get no value.
    """
    merged = changes.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, value, F.lit(None).alias("_asked")).unionByName(
        asked.select(key, at, F.lit(None).alias(value), F.struct(F.lit(True).alias("_"), *(c for c in asked.columns if c not in (key, at))).alias("_asked"))
    ).withColumn("_day", F.to_date(at))
    # At equal times moments come first, as they do not see a change made just then.
    stream = Window.partitionBy(key, "_day").orderBy(at, F.col("_asked").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = merged.groupBy(key, "_day").agg(F.max(value).alias("_most")).select(key, "_day", F.max("_most").over(earlier).alias("_before"))
    found = merged.withColumn(value, F.max(value).over(stream)).where("_asked is not null").join(days, [key, "_day"], "left")
    own = [F.col(c) if c in (key, at) else F.col(f"_asked.{c}") for c in asked.columns]
    return found.select(*own, F.greatest(value, "_before").alias(value))
