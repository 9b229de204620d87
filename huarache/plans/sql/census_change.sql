-- Population change from 2010 to 2020 by band and sex, over municipalities with sheets in both years.
WITH p AS (SELECT DISTINCT * FROM population_counts),
a AS (SELECT *, CASE lower(trim(split_part(header, ',', 1))) WHEN 'edad' THEN age_label WHEN '0' THEN age_label - 1 END AS age FROM p),
long AS (
  SELECT year, state_code, mun_code, age, 'M' AS sex, men AS population FROM a WHERE men IS NOT NULL AND age IS NOT NULL
  UNION ALL
  SELECT year, state_code, mun_code, age, 'F' AS sex, women AS population FROM a WHERE women IS NOT NULL AND age IS NOT NULL),
both_years AS (SELECT mun_code FROM p WHERE year IN (2010, 2020) GROUP BY mun_code HAVING COUNT(DISTINCT year) = 2),
b AS (SELECT CAST(5 * floor(age / 5) AS INTEGER) AS band_start, sex,
             SUM(CASE WHEN year = 2010 THEN population ELSE 0 END) AS pop_from,
             SUM(CASE WHEN year = 2020 THEN population ELSE 0 END) AS pop_to
      FROM long WHERE year IN (2010, 2020) AND mun_code IN (SELECT mun_code FROM both_years) GROUP BY 1, 2)
SELECT band_start, sex, CAST(pop_from AS BIGINT) AS pop_from, CAST(pop_to AS BIGINT) AS pop_to,
       CAST(pop_to - pop_from AS BIGINT) AS change,
       CASE WHEN pop_from = 0 THEN NULL ELSE CAST(pop_to - pop_from AS DOUBLE) * 100 / CAST(pop_from AS DOUBLE) END AS pct_change
FROM b ORDER BY band_start, sex
