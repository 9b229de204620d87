-- Percent of state 09's shoppers per municipality, without municipalities holding a branch.
WITH s AS (SELECT DISTINCT * FROM shoppers),
p AS (SELECT m.mun_code, m.mun_name, m.state_code FROM s JOIN municipalities m ON m.mun_code = struct_extract(s.address, 'mun_code')),
c AS (SELECT mun_code, mun_name, COUNT(*) AS shoppers FROM p
      WHERE state_code = '09' AND mun_code NOT IN (SELECT struct_extract(address, 'mun_code') FROM branches WHERE address IS NOT NULL)
      GROUP BY ALL),
d AS (SELECT SUM(shoppers) AS den FROM c)
SELECT mun_code, mun_name, CAST(shoppers AS BIGINT) AS shoppers,
       CAST(CAST((20000 * shoppers + den) // (2 * den) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM c, d ORDER BY pct DESC, mun_code
