-- Buyers whose last purchase is more than 90 days before 2026-01-01.
WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT DISTINCT * FROM shoppers),
last AS (SELECT shopper_id, MAX(sale_date) AS last_purchase FROM t GROUP BY 1)
SELECT s.shopper_id, s.first_name || ' ' || s.surname1 AS shopper, l.last_purchase,
       CAST(date_diff('day', l.last_purchase, DATE '2026-01-01') AS INTEGER) AS days
FROM s JOIN last l USING (shopper_id)
WHERE date_diff('day', l.last_purchase, DATE '2026-01-01') > 90
ORDER BY days DESC, shopper_id
