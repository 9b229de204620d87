"""When stock runs out, and which branch can help out."""

from __future__ import annotations

import calendar
import datetime as dt
import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huarache.plans.sales import rebalance_stock
from huarache.plans.summaries import DEFAULT_AS_OF, branch_lines
from huarache.session import stored
from huarache.sources.tables import RetailTables

LAST_DAY = dt.date(2099, 12, 31)
NEW_DAYS = 60
WHOLE = "decimal(38, 0)"


def restock_forecast(db: RetailTables, as_of: dt.date = DEFAULT_AS_OF, last: dt.date = LAST_DAY) -> DataFrame:
    """For every stock row, the day on which it runs out if it goes on selling with last year's seasons.

    All branches together give the season: units per day for each month of the
    year before ``as_of``, which is the first of a month. A stock row has a constant
    share of it, from its units in that year and the days since its SKU first
    sold. SKUs that never sold or are younger than ``NEW_DAYS`` take the mean of
    their model in the branch instead. Missing where nothing sells, or after ``last``.

    Shares and seasons are kept as whole numbers, so stock that ends exactly with a day is not off by one.
    """
    if as_of.day != 1:
        raise ValueError("a forecast starts on the first day of a month")
    year = as_of.replace(year=as_of.year - 1)
    sold = _monthly_sales(db, as_of)
    season = seasonal_rates(sold, year)
    total, days = _running_season(season, year)
    since = lambda first: F.get(F.lit(days), F.greatest(F.datediff(first, F.lit(year)), F.lit(0)))

    in_year = F.coalesce(F.sum(F.when(F.col("month") >= F.lit(year), F.col("units"))), F.lit(0))
    by_branch = sold.groupBy("branch_id", "sku_id").agg(in_year.alias("units"))
    # A SKU has a row for each branch, a model a dozen SKUs.
    firsts = db.skus.select("sku_id", "model_id").join(sold.groupBy("sku_id").agg(F.min("first").alias("first")), "sku_id", "left")
    firsts = firsts.withColumn("model_first", F.min("first").over(Window.partitionBy("model_id")))
    rows = db.stock_levels.join(by_branch, ["branch_id", "sku_id"], "left").join(firsts, "sku_id", "left").fillna(0, ["units"])
    family = Window.partitionBy("branch_id", "model_id")
    is_new = F.col("first").isNull() | (F.datediff(F.lit(as_of), "first") < NEW_DAYS)
    rows = rows.select(
        *("stock_id", "branch_id", "sku_id", "qty"),
        F.when(is_new, "model").otherwise("sku").alias("basis"),
        # The mean is kept as a sum and a number of rows.
        F.greatest(F.when(is_new, F.sum("units").over(family)).otherwise(F.col("units")), F.lit(0)).cast(WHOLE).alias("units"),
        F.when(is_new, F.count("*").over(family)).otherwise(1).alias("shared_by"),
        since(F.when(is_new, F.col("model_first")).otherwise(F.col("first"))).alias("season"),
    )
    # Stock lasts until the season since ``as_of`` has reached this much.
    months, reach = _months_ahead(season, as_of, last)
    needed = F.col("qty").cast(WHOLE) * F.col("season").cast(WHOLE) * F.col("shared_by").cast(WHOLE)
    lasts = (F.col("units") > 0) & (F.col("season") > 0) & (needed <= F.col("units") * F.lit(reach).cast(WHOLE))
    needed = F.when(lasts, F.call_function("div", needed + F.col("units") - 1, F.col("units")))
    out = F.when(F.col("qty") <= 0, F.lit(as_of)).otherwise(_day_reaching(F.col("needed"), months))
    return rows.withColumn("needed", needed).select("stock_id", "branch_id", "sku_id", "qty", "basis", out.alias("runs_out"))


def seasonal_rates(sold: DataFrame, year: dt.date) -> dict[int, int]:
    """For each month of the year from ``year`` on, the units sold per day by all branches, times a common whole number."""
    units = {r.month: r.units for r in sold.where(F.col("month") >= F.lit(year)).groupBy("month").agg(F.sum("units").alias("units")).collect()}
    months = {m: calendar.monthrange(m.year, m.month)[1] for m in _months(year, 12)}
    common = math.lcm(*months.values())
    return {m.month: max(units.get(m, 0), 0) * common // length for m, length in months.items()}


def stock_transfers(db: RetailTables, as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """How many pairs of each SKU go from which branch to which, so that stock follows sales.

    The pairs that branches give up are lined up by sending branch and the gaps by
    receiving one; the n-th pair fills the n-th gap. Two branches trade as many
    pairs as their stretches of the line overlap.
    """
    moves = rebalance_stock(db, as_of, days).groupBy("sku_id", "branch_id").agg(F.sum("move").alias("move")).where("move <> 0")
    line = Window.partitionBy("sku_id", F.col("move") > 0).orderBy("branch_id")
    moves = moves.withColumn("until", F.sum(F.abs("move")).over(line)).withColumn("after", F.col("until") - F.abs("move"))
    end = lambda condition, branch, side: moves.where(condition).select("sku_id", F.col("branch_id").alias(branch), F.struct("after", "until").alias(side))
    # A SKU has at most one row for each branch on either side.
    pairs = end("move < 0", "from_branch", "sent").join(end("move > 0", "to_branch", "gap"), "sku_id")
    units = F.least("sent.until", "gap.until") - F.greatest("sent.after", "gap.after")
    return pairs.select("sku_id", "from_branch", "to_branch", units.alias("units")).where("units > 0")


def _monthly_sales(db: RetailTables, before: dt.date) -> DataFrame:
    """``(branch_id, sku_id, month, units, first)``: sales up to a day by month, with the first day of each."""
    lines = branch_lines(db, F.col("sale_date") < F.lit(before))
    by_month = lines.groupBy("branch_id", "sku_id", F.trunc("sale_date", "month").alias("month"))
    return stored(by_month.agg(F.sum("qty").alias("units"), F.min("sale_date").alias("first")), "monthly-sales")


def _months(first: dt.date, count: int) -> list[dt.date]:
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(count)]


def _running_season(season: dict[int, int], year: dt.date) -> tuple[int, list[int]]:
    """The season summed over the year, and over what is left of it from each of its days on."""
    rates = [season[m.month] for m in _months(year, 12) for _ in range(calendar.monthrange(m.year, m.month)[1])]
    left = list(itertools.accumulate(reversed(rates)))[::-1]
    return left[0], left


def _months_ahead(season: dict[int, int], first: dt.date, last: dt.date) -> tuple[list[tuple[dt.date, int, int]], int]:
    """The first day of each month ahead with the season summed before it and its rate; and the sum after all of them."""
    months, total = [], 0
    for month in _months(first, (last.year - first.year) * 12 + last.month - first.month + 1):
        months.append((month, total, season[month.month]))
        length = calendar.monthrange(month.year, month.month)[1]
        total += season[month.month] * (length if month.replace(day=length) <= last else last.day)
    return months, total


def _day_reaching(needed: Column, months: list[tuple[dt.date, int, int]]) -> Column:
    """The day by whose end the season has summed to ``needed``, a whole number above 0: first the year, then the month, then the day."""
    befores = [before for _, before, _ in months]
    reached = lambda sums: F.size(F.filter(sums, lambda before: before < needed))
    start = (reached(F.lit(befores[::12])) - 1) * 12
    month = start + reached(F.slice(F.lit(befores), start + 1, 12)) - 1
    first, before, rate = (F.get(F.lit(list(column)), month) for column in zip(*months))
    return F.when(needed.isNotNull(), F.date_add(first, (F.call_function("div", needed - before + rate - 1, rate) - 1).cast("int")))
