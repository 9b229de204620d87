-- Pairs in stock and empty stock rows of every branch at the end of each day from January to March 2026.
WITH n AS (SELECT DISTINCT record_id, log_id, event_ts, regexp_extract_all(message, '\d+') AS numbers FROM stock_log),
c AS (SELECT record_id AS stock_id, log_id, event_ts, CAST(numbers[2] AS BIGINT) AS qty FROM n WHERE len(numbers) >= 2),
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY)),
known AS (SELECT stock_id, day, arg_max(qty, log_id) AS qty FROM c JOIN d ON event_ts < day + INTERVAL 1 DAY GROUP BY 1, 2),
q AS (SELECT s.branch_id, d.day, COALESCE(k.qty, s.qty) AS qty
      FROM stock_levels s CROSS JOIN d LEFT JOIN known k ON k.stock_id = s.stock_id AND k.day = d.day)
SELECT branch_id, day, CAST(SUM(qty) AS BIGINT) AS units, COUNT(*) FILTER (qty <= 0) AS empty FROM q GROUP BY 1, 2
