-- Population by year and five-year band, with its share of the year and men per 100 women.
WITH p AS (SELECT DISTINCT * FROM population_counts),
a AS (SELECT *, CASE lower(trim(split_part(header, ',', 1))) WHEN 'edad' THEN age_label WHEN '0' THEN age_label - 1 END AS age FROM p),
long AS (
  SELECT year, state_code, mun_code, age, 'M' AS sex, men AS population FROM a WHERE men IS NOT NULL AND age IS NOT NULL
  UNION ALL
  SELECT year, state_code, mun_code, age, 'F' AS sex, women AS population FROM a WHERE women IS NOT NULL AND age IS NOT NULL),
b AS (SELECT year, CAST(5 * floor(age / 5) AS INTEGER) AS band_start,
             SUM(CASE WHEN sex = 'M' THEN population ELSE 0 END) AS men,
             SUM(CASE WHEN sex = 'F' THEN population ELSE 0 END) AS women
      FROM long GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, band_start, CAST(men AS BIGINT) AS men, CAST(women AS BIGINT) AS women,
       CAST(men + women AS BIGINT) AS population,
       CAST(men + women AS DOUBLE) / CAST(SUM(men + women) OVER (PARTITION BY year) AS DOUBLE) AS share,
       CASE WHEN women = 0 THEN NULL ELSE CAST(men AS DOUBLE) * 100 / CAST(women AS DOUBLE) END AS men_per_100_women
FROM b ORDER BY year, band_start
