"""Projections follow the censuses that they are made from."""


import pytest
from builders import census_row, db_of
from pyspark.sql import functions as F

from huarache.plans import population


def test_a_step_from_the_first_census_gives_the_second(spark):
    sheets = [
        census_row(year, "09002", year, "Edad,H,M", age, 50 + (age * 7 + year) % 31, 40 + (age * 11 + year) % 29)
        for year in (2010, 2020) for age in range(101)
    ]
    second = {}
    for sheet, _, _, year, _, age, men, women in sheets:
        for sex, n in (("M", men), ("F", women)):
            if year == 2020:
                second[age // 5 * 5, sex] = second.get((age // 5 * 5, sex), 0) + n
    db = db_of(spark, population_counts=[*sheets, sheets[0]])
    start, end = population._counted(db, 2010), population._counted(db, 2020)
    both = start.select(F.struct("men", "women").alias("start")).crossJoin(end.select(F.struct("men", "women").alias("end")))
    step = both.select(population.projected(F.col("start"), F.col("start"), F.col("end")).alias("p")).first().p
    for sex, people in (("M", step.men), ("F", step.women)):
        assert people == [pytest.approx(second[band, sex]) for band in range(0, 101, 5)]


def test_municipalities_without_both_censuses_and_empty_bands(spark):
    rows = [census_row(1, "09002", 2010, "0,H,M", 1, None, 5), census_row(2, "09002", 2020, "Edad,H,M", 10, 4, None), census_row(3, "09010", 2020, "Edad,H,M", 10, 4, 4)]
    found = population.population_projection(db_of(spark, population_counts=rows)).collect()
    assert {r.mun_code for r in found} == {"09002"} and len(found) == 3 * 21 * 2
    assert all(r.population == 0 for r in found)
