-- Per shopper: tickets, spend, first and last purchase, days since the last, rank by spend.
WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT DISTINCT shopper_id FROM shoppers),
per AS (SELECT shopper_id, COUNT(*) AS n, SUM(total) AS spend, MIN(sale_date) AS f, MAX(sale_date) AS l FROM t GROUP BY 1),
x AS (SELECT s.shopper_id, CAST(COALESCE(n, 0) AS BIGINT) AS tickets, CAST(COALESCE(spend, 0) AS DECIMAL(22, 2)) AS spend,
             f AS first_purchase, l AS last_purchase, CAST(date_diff('day', l, DATE '2026-01-01') AS INTEGER) AS days_since_last
      FROM s LEFT JOIN per USING (shopper_id))
SELECT *, CAST(rank() OVER (ORDER BY spend DESC) AS BIGINT) AS spend_rank FROM x
