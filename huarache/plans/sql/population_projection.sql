-- Population by municipality, age band and sex, projected from the censuses of 2010 and 2020 in steps of ten years.
WITH RECURSIVE p AS (SELECT DISTINCT * FROM population_counts WHERE year IN (2010, 2020)),
a AS (SELECT *, CASE lower(trim(split_part(header, ',', 1))) WHEN 'edad' THEN age_label WHEN '0' THEN age_label - 1 END AS age FROM p),
b AS (SELECT mun_code, year, LEAST(5 * (age // 5), 100) AS band, CAST(COALESCE(SUM(men), 0) AS DOUBLE) AS m, CAST(COALESCE(SUM(women), 0) AS DOUBLE) AS f
      FROM a WHERE age IS NOT NULL GROUP BY ALL),
muns AS (SELECT mun_code FROM p GROUP BY 1 HAVING COUNT(DISTINCT year) = 2),
grid AS (SELECT mun_code, year, band, sex FROM muns, (VALUES (2010), (2020)) y(year), range(0, 101, 5) r(band), (VALUES ('M'), ('F')) s(sex)),
c AS (SELECT g.*, COALESCE(CASE g.sex WHEN 'M' THEN b.m ELSE b.f END, 0) AS n FROM grid g LEFT JOIN b USING (mun_code, year, band)),
-- Bands 90 and over move into band 100 together.
r AS (SELECT e.mun_code, e.sex, e.band, CASE WHEN SUM(s.n) = 0 THEN 0 ELSE ANY_VALUE(e.n) / SUM(s.n) END AS ratio
      FROM c e JOIN c s ON s.mun_code = e.mun_code AND s.sex = e.sex AND s.year = 2010 AND LEAST(s.band + 10, 100) = e.band
      WHERE e.year = 2020 GROUP BY 1, 2, 3),
w AS (SELECT mun_code, SUM(n) FILTER (band BETWEEN 15 AND 40) AS w0, SUM(n) FILTER (band BETWEEN 20 AND 45) AS w5 FROM c WHERE year = 2020 AND sex = 'F' GROUP BY 1),
k AS (SELECT c.mun_code, c.sex, c.band, CASE WHEN (CASE c.band WHEN 0 THEN w0 ELSE w5 END) = 0 THEN 0 ELSE n / (CASE c.band WHEN 0 THEN w0 ELSE w5 END) END AS ratio
      FROM c JOIN w USING (mun_code) WHERE year = 2020 AND band < 10),
older AS (
  SELECT 2020 AS year, mun_code, band, sex, n FROM c WHERE year = 2020 AND band >= 0
  UNION ALL
  SELECT * FROM (
    WITH aged AS (SELECT o.year + 10 AS year, o.mun_code, r.band, o.sex, SUM(o.n) * ANY_VALUE(r.ratio) AS n
                  FROM older o JOIN r ON r.mun_code = o.mun_code AND r.sex = o.sex AND r.band = LEAST(o.band + 10, 100)
                  WHERE o.year < 2050 GROUP BY ALL)
    SELECT * FROM aged
    UNION ALL
    SELECT g.year, k.mun_code, k.band, k.sex, SUM(g.n) * ANY_VALUE(k.ratio) AS n
    FROM aged g JOIN k ON k.mun_code = g.mun_code
    WHERE g.sex = 'F' AND g.band BETWEEN 15 + k.band AND 40 + k.band GROUP BY ALL))
SELECT CAST(year AS INTEGER) AS year, mun_code, CAST(band AS INTEGER) AS band_start, sex, n AS population FROM older WHERE year > 2020
