"""Population by age and sex from census sheets.

Sheets come with two header styles: those whose first header field is
``Edad`` label rows with the age itself (0-100), those whose first field is
``0`` label them one higher (1-101).  Both become one long table
``(year, state_code, mun_code, age, sex, population)``; age 100 means 100
and over.  The profile and change jobs aggregate that table by five-year
age band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huarache.sources.tables import RetailTables


def age_offset(header: F.Column) -> F.Column:
    """0 for an ``Edad`` header, 1 for a ``0`` header (any case or spacing), else missing."""
    first = F.lower(F.trim(F.split(header, ",")[0]))
    return F.when(first == "edad", F.lit(0)).when(first == "0", F.lit(1))


def census_long(sheets: DataFrame) -> DataFrame:
    """Sheet rows (one per age label, men and women as columns) as one row per age and sex.

    Missing counts give no row.
    """
    aged = sheets.withColumn("age", F.col("age_label") - age_offset(F.col("header")))
    long = aged.unpivot(
        ["year", "state_code", "mun_code", "sheet_id", "age"], ["men", "women"], "_column", "population"
    )
    return long.filter(F.col("population").isNotNull() & F.col("age").isNotNull()).select(
        F.col("year").cast("int").alias("year"),
        "state_code",
        "mun_code",
        F.col("age").cast("int").alias("age"),
        F.when(F.col("_column") == "men", F.lit("M")).otherwise(F.lit("F")).alias("sex"),
        F.col("population").cast("bigint").alias("population"),
    )


def census_normalise(db: RetailTables) -> DataFrame:
    """Population by year, municipality, age and sex from every sheet."""
    return census_long(db.population_counts)


def _banded(long: DataFrame, width: int) -> DataFrame:
    return long.withColumn("band_start", (F.floor(F.col("age") / width) * width).cast("int"))


def census_age_sex_profile(db: RetailTables, width: int = 5) -> DataFrame:
    """Population by year and age band with the band's share of the year and men per 100 women."""
    banded = _banded(census_long(db.population_counts), width)
    per = banded.groupBy("year", "band_start").agg(
        F.sum(F.when(F.col("sex") == "M", F.col("population")).otherwise(0)).cast("bigint").alias("men"),
        F.sum(F.when(F.col("sex") == "F", F.col("population")).otherwise(0)).cast("bigint").alias("women"),
    )
    per = per.withColumn("population", F.col("men") + F.col("women"))
    # One row per band: a year's window holds about twenty rows.
    year_total = F.sum("population").over(Window.partitionBy("year"))
    return per.select(
        "year",
        "band_start",
        "men",
        "women",
        "population",
        F.when(year_total != 0, F.col("population") / year_total).alias("share"),
        F.when(F.col("women") != 0, F.col("men") * 100.0 / F.col("women")).alias("men_per_100_women"),
    ).orderBy("year", "band_start")


def census_change(db: RetailTables, from_year: int = 2010, to_year: int = 2020, width: int = 5) -> DataFrame:
    """Population change between two census years by age band and sex.

    Only municipalities with a sheet in both years take part.
    """
    sheets = db.population_counts
    both = (
        sheets.filter(F.col("year").isin(from_year, to_year))
        .groupBy("mun_code")
        .agg(F.count_distinct("year").alias("_years"))
        .filter(F.col("_years") == 2)
        .select("mun_code")
    )
    long = census_long(sheets.filter(F.col("year").isin(from_year, to_year)).join(both, "mun_code", "left_semi"))
    banded = _banded(long, width)
    per = banded.groupBy("band_start", "sex").agg(
        F.sum(F.when(F.col("year") == from_year, F.col("population")).otherwise(0)).cast("bigint").alias("pop_from"),
        F.sum(F.when(F.col("year") == to_year, F.col("population")).otherwise(0)).cast("bigint").alias("pop_to"),
    )
    return per.select(
        "band_start",
        "sex",
        "pop_from",
        "pop_to",
        (F.col("pop_to") - F.col("pop_from")).alias("change"),
        F.when(F.col("pop_from") != 0, (F.col("pop_to") - F.col("pop_from")) * 100.0 / F.col("pop_from")).alias(
            "pct_change"
        ),
    ).orderBy("band_start", "sex")


def census_indicators(db: RetailTables) -> DataFrame:
    """Per year and municipality: population, median age, dependency ratio and Whipple's index of age heaping."""
    age = (F.col("age_label") - age_offset(F.col("header"))).alias("age")
    both = (F.coalesce("men", F.lit(0)) + F.coalesce("women", F.lit(0))).alias("n")
    ages = db.population_counts.select(F.col("year").cast("int").alias("year"), "mun_code", age, both).where("age is not null")
    ages = ages.groupBy("year", "mun_code", "age").agg(F.sum("n").alias("n"))
    # A municipality has at most 101 ages.
    place = Window.partitionBy("year", "mun_code")
    reached = F.sum("n").over(place.orderBy("age"))
    half = ages.withColumn("reached", reached).withColumn("population", F.sum("n").over(place))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    age = F.col("age")
    working = count(age.between(15, 64))
    adult = count(age.between(23, 62))
    ratio = lambda part, whole, factor: F.when(whole != 0, part * F.lit(float(factor)) / whole)
    return half.groupBy("year", "mun_code").agg(
        F.sum("n").cast("bigint").alias("population"),
        F.min(F.when((F.col("population") > 0) & (2 * F.col("reached") >= F.col("population")), age)).alias("median_age"),
        ratio(count(~age.between(15, 64)), working, 100).alias("dependency"),
        ratio(count(age.between(25, 60) & (age % 5 == 0)), adult, 500).alias("whipple"),
    )
