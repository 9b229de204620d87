"""The population that the shops serve: projections by the cohort-component method, and how many of it they reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huarache.plans.census import age_offset
from huarache.sources.tables import RetailTables

WALK_IN = 1
WIDTH = 5
BANDS = tuple(range(0, 101, WIDTH))
OLDEST = len(BANDS) - 1
# The women whose number sets that of the youngest two bands: those aged 15-44, and five years later 20-49.
MOTHERS = (slice(3, 9), slice(4, 10))


def population_projection(db: RetailTables, from_year: int = 2010, to_year: int = 2020, steps: int = 3) -> DataFrame:
    """Each municipality's population by age band and sex, ``steps`` censuses ahead of ``to_year``.

    Every step leads on by the ten years between the censuses: a band grows or
    shrinks on its way to the one ten years older as it did between them, and
    children keep their ratio to the women of child-bearing age. Only
    municipalities counted in both years take part. A ratio to nobody is 0.
    """
    start, end = _counted(db, from_year), _counted(db, to_year)
    both = start.select("mun_code", F.struct("men", "women").alias("start")).join(end.select("mun_code", F.struct("men", "women").alias("end")), "mun_code")
    start, end = F.col("start"), F.col("end")
    # The fold keeps every step; the next one starts from the last.
    onwards = lambda steps, _: F.concat(steps, F.transform(F.slice(steps, -1, 1), lambda now: projected(now, start, end)))
    ahead = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.array(end), onwards)
    future = both.select("mun_code", F.posexplode(ahead).alias("step", "people")).where("step > 0")
    year = (F.lit(to_year) + F.col("step") * (to_year - from_year)).alias("year")
    long = future.select("mun_code", year, F.col("people.men").alias("M"), F.col("people.women").alias("F")).unpivot(["mun_code", "year"], ["M", "F"], "sex", "people")
    rows = long.select("year", "mun_code", "sex", F.posexplode("people").alias("band", "population"))
    return rows.select("year", "mun_code", (F.col("band") * WIDTH).alias("band_start"), "sex", "population")


def projected(now: Column, start: Column, end: Column) -> Column:
    """The ``men`` and ``women`` by band, one step after ``now``, given those of two censuses one step apart."""
    women = _older(now.women, start.women, end.women)
    births = lambda sex: [_ratio(end[sex][i], _total(end.women, mothers)) * sum(women[mothers]) for i, mothers in enumerate(MOTHERS)]
    men = _older(now.men, start.men, end.men)
    return F.struct(F.array(*births("men"), *men[2:]).alias("men"), F.array(*births("women"), *women[2:]).alias("women"))


def _older(now: Column, start: Column, end: Column) -> list[Column | None]:
    """The bands from 10 years on; the oldest one gathers everybody beyond."""
    last = slice(OLDEST - 2, OLDEST + 1)
    moved = [now[i - 2] * _ratio(end[i], start[i - 2]) for i in range(2, OLDEST)]
    return [None, None, *moved, _total(now, last) * _ratio(end[OLDEST], _total(start, last))]


def _total(people: Column, bands: slice) -> Column:
    return sum((people[i] for i in range(len(BANDS))[bands][1:]), people[range(len(BANDS))[bands][0]])


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, 0.0).otherwise(part / whole)


def _counted(db: RetailTables, year: int) -> DataFrame:
    """One row per municipality with an array of men and one of women by band."""
    age = F.col("age_label") - age_offset(F.col("header"))
    sheets = db.table("population_counts", where=F.col("year") == year).withColumn("band", F.least(F.floor(age / WIDTH), F.lit(OLDEST)))

    def by_band(column: str, bands: Sequence[int] = range(len(BANDS))) -> Column:
        count = lambda band: F.sum(F.when(F.col("band") == band, F.col(column)))
        return F.array(*(F.coalesce(count(band), F.lit(0)).cast("double") for band in bands)).alias(column)

    return sheets.groupBy("mun_code").agg(by_band("men"), by_band("women"))


def market_penetration(db: RetailTables) -> DataFrame:
    """Per municipality with a census: shoppers, buyers and spend, beside the population of its latest year.

    The walk-in account lives nowhere and is left out.
    """
    people = F.coalesce("men", F.lit(0)) + F.coalesce("women", F.lit(0))
    years = db.population_counts.groupBy("mun_code", "year").agg(F.sum(people).cast("bigint").alias("population"))
    latest = years.groupBy("mun_code").agg(F.max(F.struct("year", "population")).alias("census")).select("mun_code", "census.*")
    spent = db.tickets.groupBy("shopper_id").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("spend"))
    homes = db.shoppers.where(F.col("shopper_id") != WALK_IN).select("shopper_id", F.col("address.mun_code").alias("mun_code"))
    reached = homes.join(spent, "shopper_id", "left").groupBy("mun_code").agg(
        F.count("*").alias("shoppers"), F.count("spend").alias("buyers"), F.sum("spend").alias("spend")
    )
    number = lambda column: F.coalesce(column, F.lit(0))
    spend = number("spend").cast("decimal(22, 2)")
    per_head = lambda value: F.when(F.col("population") != 0, value / F.col("population"))
    return latest.join(reached, "mun_code", "left").select(
        "mun_code", "year", "population", number("shoppers").alias("shoppers"), number("buyers").alias("buyers"), spend.alias("spend"),
        per_head(number("shoppers") * 1000.0).alias("shoppers_per_1000"), per_head(spend.cast("double")).alias("spend_per_head"),
    )
