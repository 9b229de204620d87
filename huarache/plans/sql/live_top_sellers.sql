-- The best sellers of each month, by the tickets loaded before its eighth day after the end and by all.
WITH t AS (SELECT DISTINCT * FROM tickets),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, seller_id, total, loaded_at FROM t),
s AS (SELECT month, 'closed' AS stage, seller_id, SUM(total) AS total FROM m WHERE loaded_at < month + INTERVAL 1 MONTH + INTERVAL 7 DAY GROUP BY ALL
      UNION ALL SELECT month, 'final', seller_id, SUM(total) FROM m GROUP BY ALL)
SELECT month, stage, seller_id, CAST(total AS DECIMAL(22, 2)) AS total FROM s WHERE total IS NOT NULL
QUALIFY total = MAX(total) OVER (PARTITION BY month, stage)
