-- Census sheets as one long table of population by year, municipality, age and sex.
WITH p AS (SELECT DISTINCT * FROM population_counts),
a AS (SELECT *, CASE lower(trim(split_part(header, ',', 1))) WHEN 'edad' THEN age_label WHEN '0' THEN age_label - 1 END AS age FROM p),
long AS (
  SELECT year, state_code, mun_code, age, 'M' AS sex, men AS population FROM a WHERE men IS NOT NULL AND age IS NOT NULL
  UNION ALL
  SELECT year, state_code, mun_code, age, 'F' AS sex, women AS population FROM a WHERE women IS NOT NULL AND age IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, state_code, mun_code, CAST(age AS INTEGER) AS age, sex, CAST(population AS BIGINT) AS population
FROM long ORDER BY year, mun_code, age, sex
