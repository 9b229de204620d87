"""Past stock quantities, told from the log of changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huarache.operators.asof import latest_before
from huarache.sources.tables import RetailTables

LOGGED_FROM, LOGGED_TO = dt.date(2026, 1, 1), dt.date(2026, 3, 31)


def logged_changes(db: RetailTables) -> DataFrame:
    """``(stock_id, at, change)``: every logged change, ``change`` being its ``log_id`` and new quantity.

    The message names the old quantity first and the new one second; rows with fewer numbers are left out.
    """
    new = F.get(F.regexp_extract_all("message", F.lit(r"\d+"), F.lit(0)), F.lit(1)).try_cast("bigint")
    changes = db.table("stock_log").select(F.col("record_id").alias("stock_id"), F.col("event_ts").alias("at"), "log_id", new.alias("qty"))
    return changes.where("qty is not null").select("stock_id", "at", F.struct("log_id", "qty").alias("change"))


def quantities_at(db: RetailTables, asked: DataFrame) -> DataFrame:
    """``asked`` with the quantity that each of its stock rows had at its moment.

    ``asked`` has ``stock_id`` and ``at``, a timestamp, and any further columns. Adds
    ``branch_id``, ``opening`` (the quantity before any change), ``qty`` and ``last_log_id``
    (the change that led to it, if any). Stock rows that do not exist are left out.
    """
    opening = db.stock_levels.select("stock_id", "branch_id", F.col("qty").cast("bigint").alias("opening"))
    found = latest_before(asked, logged_changes(db), "stock_id", "at", "change").join(opening, "stock_id")
    return found.select(
        *asked.columns, "branch_id", "opening", F.coalesce("change.qty", "opening").alias("qty"), F.col("change.log_id").alias("last_log_id")
    )


def stock_as_of(db: RetailTables, first: dt.date = LOGGED_FROM, last: dt.date = LOGGED_TO) -> DataFrame:
    """Per branch and day: the pairs in stock and the empty stock rows at the day's end.

    Only days on which a stock row changed are looked up; what they add or take is
    then summed from day to day, so rows and days without changes cost nothing.
    """
    midnight = (F.to_date("at") + F.expr("interval 1 day")).cast("timestamp_ntz")
    changed = quantities_at(db, logged_changes(db).select("stock_id", midnight.alias("at")).distinct())
    # A stock row has one row for each day on which it changed.
    before = F.coalesce(F.lag("qty").over(Window.partitionBy("stock_id").orderBy("at")), "opening")
    is_empty = lambda qty: (qty <= 0).cast("int")
    day = F.greatest(F.date_sub("at", 1), F.lit(first)).alias("day")
    moves = changed.withColumn("before", before).groupBy("branch_id", day).agg(
        F.sum(F.col("qty") - F.col("before")).alias("units"), F.sum(is_empty(F.col("qty")) - is_empty(F.col("before"))).alias("empty")
    )
    opening = db.stock_levels.groupBy("branch_id").agg(F.sum("qty").alias("opening_units"), F.sum(is_empty(F.col("qty"))).alias("opening_empty"))
    days = opening.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last)))).join(moves, ["branch_id", "day"], "left")
    so_far = Window.partitionBy("branch_id").orderBy("day")
    total = lambda name: (F.col(f"opening_{name}") + F.coalesce(F.sum(name).over(so_far), F.lit(0))).alias(name)
    return days.select("branch_id", "day", total("units"), total("empty"))
