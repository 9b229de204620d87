-- Shoppers whose spend is strictly above the mean spend of buyers.
WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT DISTINCT * FROM shoppers),
spend AS (SELECT shopper_id, SUM(total) AS spend FROM t WHERE total IS NOT NULL GROUP BY shopper_id),
stats AS (SELECT COUNT(*) AS n, SUM(spend) AS tot FROM spend)
SELECT s.shopper_id,
       concat_ws(' ', s.first_name, s.surname1, s.surname2) AS shopper,
       m.state_name AS state,
       m.mun_name AS municipality,
       CAST(sp.spend AS DECIMAL(22, 2)) AS spend
FROM spend sp
JOIN s USING (shopper_id)
JOIN municipalities m ON m.mun_code = struct_extract(s.address, 'mun_code')
CROSS JOIN stats
WHERE sp.spend * stats.n > stats.tot
ORDER BY spend DESC, shopper_id
