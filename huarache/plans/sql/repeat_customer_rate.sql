-- Percent of buyers (shopper ids in tickets) with more than one ticket and a shopper row.
WITH t AS (SELECT DISTINCT * FROM tickets),
per AS (SELECT shopper_id, COUNT(*) AS n FROM t GROUP BY 1),
known AS (SELECT DISTINCT shopper_id FROM shoppers),
c AS (SELECT COUNT(*) FILTER (WHERE n > 1 AND shopper_id IN (SELECT shopper_id FROM known)) AS r, COUNT(*) AS b FROM per)
SELECT CAST(r AS BIGINT) AS repeat_buyers, CAST(b AS BIGINT) AS buyers,
       CAST((2000000 * r + b) // (2 * b) AS DOUBLE) / 10000 AS pct
FROM c
