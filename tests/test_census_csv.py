"""Census CSV sheets with both header styles (small sheets made up for the test)."""

from huarache.sources.census_csv import read_census_csv


def test_both_header_styles_give_ages_0_to_100(spark, tmp_path):
    old = tmp_path / "TAM2010.csv"
    new = tmp_path / "TAM2020.csv"
    old.write_text("Edad,Hombres ,Mujeres\n" + "".join(f"{a},{100 + a},{200 + a}\n" for a in range(101)))
    new.write_text("0,Hombres,Mujeres\n" + "".join(f"{a + 1},{300 + a},{400 + a}\n" for a in range(101)))
    rows = read_census_csv(spark, [str(old), str(new)]).collect()
    for year in (2010, 2020):
        assert {r.age for r in rows if r.year == year} == set(range(101))
    assert sum(r.population for r in rows if r.year == 2010) == sum(300 + 2 * a for a in range(101))
    assert sum(r.population for r in rows if r.year == 2020) == sum(700 + 2 * a for a in range(101))
    first_2020 = [r for r in rows if r.year == 2020 and r.age == 0 and r.sex == "M"]
    assert first_2020[0].population == 300


def test_missing_counts_are_not_headers(spark, tmp_path):
    sheet = tmp_path / "TAM2010.csv"
    sheet.write_text("Edad,Hombres,Mujeres\n0,,5\n1,3,\n2,4,4\n")
    rows = sorted((r.age, r.sex, r.population) for r in read_census_csv(spark, [str(sheet)]).collect())
    assert rows == [(0, "F", 5), (1, "M", 3), (2, "F", 4), (2, "M", 4)]
