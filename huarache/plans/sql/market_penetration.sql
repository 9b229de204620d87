-- Shoppers, buyers and spend per municipality beside the population of its latest census.
WITH p AS (SELECT mun_code, year, CAST(SUM(COALESCE(men, 0) + COALESCE(women, 0)) AS BIGINT) AS population
           FROM (SELECT DISTINCT * FROM population_counts) GROUP BY 1, 2 QUALIFY year = MAX(year) OVER (PARTITION BY mun_code)),
s AS (SELECT DISTINCT shopper_id, address.mun_code AS mun_code FROM shoppers WHERE shopper_id <> 1),
t AS (SELECT shopper_id, SUM(total) AS spend FROM (SELECT DISTINCT ticket_id, shopper_id, total FROM tickets) GROUP BY 1),
m AS (SELECT mun_code, COUNT(*) AS shoppers, COUNT(t.shopper_id) AS buyers, SUM(spend) AS spend FROM s LEFT JOIN t USING (shopper_id) GROUP BY 1)
SELECT mun_code, year, population, COALESCE(shoppers, 0) AS shoppers, COALESCE(buyers, 0) AS buyers, CAST(COALESCE(spend, 0) AS DECIMAL(22, 2)) AS spend,
       CASE WHEN population <> 0 THEN COALESCE(shoppers, 0) * 1000.0 / population::DOUBLE END AS shoppers_per_1000,
       CASE WHEN population <> 0 THEN COALESCE(spend, 0)::DOUBLE / population END AS spend_per_head
FROM p LEFT JOIN m USING (mun_code)
