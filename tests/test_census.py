"""Census sheets with both header styles."""

from builders import census_row, db_of

from huarache.plans import census


def _sheets():
    rows = []
    for age in range(101):
        rows.append(census_row(1, "09002", 2010, "Edad,Hombres ,Mujeres", age, 10 + age, 20))
        rows.append(census_row(2, "09002", 2020, " 0 ,hombres,mujeres", age + 1, 11 + age, 20 if age else None))
    rows.append(census_row(3, "09003", 2010, "EDAD, Hombres, Mujeres", 5, 7, 7))
    return rows + rows[:3]


def test_normalise_aligns_age_origins_and_keeps_totals(spark):
    db = db_of(spark, population_counts=_sheets())
    long = census.census_normalise(db).collect()
    ages = {(r.year, r.mun_code): set() for r in long}
    for r in long:
        ages[(r.year, r.mun_code)].add(r.age)
    assert ages[(2010, "09002")] == ages[(2020, "09002")] == set(range(101))
    total_2010 = sum(r.population for r in long if r.year == 2010 and r.mun_code == "09002")
    assert total_2010 == sum(10 + a + 20 for a in range(101))
    assert not [r for r in long if r.year == 2020 and r.age == 0 and r.sex == "F"]


def test_profile_shares_sum_to_one_and_change_uses_both_years(spark):
    db = db_of(spark, population_counts=_sheets())
    profile = census.census_age_sex_profile(db).collect()
    for year in (2010, 2020):
        assert abs(sum(r.share for r in profile if r.year == year) - 1) < 1e-12
    assert [r.band_start for r in profile if r.year == 2010][-1] == 100
    change = {(r.band_start, r.sex): r for r in census.census_change(db).collect()}
    band0 = change[(0, "M")]
    assert band0.pop_from == sum(10 + a for a in range(5))
    assert band0.pop_to == sum(11 + a for a in range(5))
    assert band0.change == 5
