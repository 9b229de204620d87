-- Percent of buyers with more than one unit bought in total.
WITH t AS (SELECT DISTINCT * FROM tickets),
l AS (SELECT DISTINCT * FROM ticket_lines),
per AS (SELECT t.shopper_id, SUM(l.qty) AS units FROM t LEFT JOIN l USING (ticket_id) GROUP BY 1),
known AS (SELECT DISTINCT shopper_id FROM shoppers),
c AS (SELECT COUNT(*) FILTER (WHERE units > 1 AND shopper_id IN (SELECT shopper_id FROM known)) AS r, COUNT(*) AS b FROM per)
SELECT CAST(r AS BIGINT) AS repeat_buyers, CAST(b AS BIGINT) AS buyers,
       CAST((2000000 * r + b) // (2 * b) AS DOUBLE) / 10000 AS pct
FROM c
