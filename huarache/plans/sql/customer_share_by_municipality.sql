-- Shoppers per municipality over the shoppers of state 09, a fraction shown with '%'.
WITH s AS (SELECT DISTINCT * FROM shoppers),
p AS (SELECT m.mun_code, m.mun_name, m.state_code FROM s JOIN municipalities m ON m.mun_code = struct_extract(s.address, 'mun_code')),
c AS (SELECT mun_code, mun_name, state_code, COUNT(*) AS shoppers FROM p GROUP BY ALL),
d AS (SELECT SUM(shoppers) AS den FROM c WHERE state_code = '09')
SELECT mun_code, mun_name, CAST(shoppers AS BIGINT) AS shoppers,
       CAST(CAST(CAST((200 * shoppers + den) // (2 * den) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS VARCHAR) || '%' AS pct
FROM c, d ORDER BY pct DESC, mun_code
