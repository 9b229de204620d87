-- The day on which each stock row runs out at last year's seasonal rate of sale. 13020 is a multiple of every month's
-- length in 2025, so seasons stay whole numbers.
WITH t AS (SELECT DISTINCT ticket_id, seller_id, sale_date FROM tickets WHERE sale_date < DATE '2026-01-01'),
l AS (SELECT se.branch_id, l.sku_id, t.sale_date, l.qty FROM (SELECT DISTINCT * FROM ticket_lines) l JOIN t USING (ticket_id) JOIN sellers se USING (seller_id)),
d AS (SELECT CAST(range AS DATE) AS day, month(range) AS m FROM range(DATE '2025-01-01', DATE '2100-01-01', INTERVAL 1 DAY)),
s AS (SELECT m, CAST(GREATEST(COALESCE(SUM(qty), 0), 0) AS HUGEINT) * 13020 // ANY_VALUE(n) AS rate
      FROM (SELECT m, COUNT(*) AS n FROM d WHERE year(day) = 2025 GROUP BY m) LEFT JOIN l ON month(sale_date) = m AND year(sale_date) = 2025 GROUP BY m),
left_over AS (SELECT day, CAST(SUM(rate) OVER (ORDER BY day DESC) AS HUGEINT) AS season FROM d JOIN s USING (m) WHERE year(day) = 2025),
ahead AS (SELECT MIN(day) AS runs_out, total FROM (
            SELECT day, CAST(SUM(rate) OVER (ORDER BY day) AS HUGEINT) AS total FROM d JOIN s USING (m) WHERE year(day) > 2025) GROUP BY total),
k AS (SELECT model_id, v.sku_id FROM (SELECT model_id, unnest(variants) AS v FROM models)),
f AS (SELECT sku_id, MIN(sale_date) AS first FROM l GROUP BY 1),
m AS (SELECT k.sku_id, k.model_id, f.first, MIN(f.first) OVER (PARTITION BY k.model_id) AS model_first FROM k LEFT JOIN f USING (sku_id)),
u AS (SELECT branch_id, sku_id, SUM(qty) AS units FROM l WHERE year(sale_date) = 2025 GROUP BY 1, 2),
r AS (SELECT sl.*, m.model_id, m.first, m.model_first, COALESCE(u.units, 0) AS units,
             m.first IS NULL OR DATE '2026-01-01' - m.first < 60 AS is_new
      FROM stock_levels sl LEFT JOIN m USING (sku_id) LEFT JOIN u ON u.branch_id = sl.branch_id AND u.sku_id = sl.sku_id),
x AS (SELECT *, CASE WHEN is_new THEN 'model' ELSE 'sku' END AS basis,
             CAST(GREATEST(CASE WHEN is_new THEN SUM(units) OVER w ELSE units END, 0) AS HUGEINT) AS sold,
             CASE WHEN is_new THEN COUNT(*) OVER w ELSE 1 END AS rows,
             GREATEST(CASE WHEN is_new THEN model_first ELSE first END, DATE '2025-01-01') AS since
      FROM r WINDOW w AS (PARTITION BY branch_id, model_id)),
n AS (SELECT x.*, CASE WHEN model_first IS NOT NULL AND sold > 0 AND season > 0 THEN (qty * season * rows + sold - 1) // sold END AS needed
      FROM x LEFT JOIN left_over ON day = since)
SELECT stock_id, branch_id, sku_id, qty, basis, CASE WHEN qty <= 0 THEN DATE '2026-01-01' ELSE runs_out END AS runs_out
FROM n ASOF LEFT JOIN ahead ON n.needed <= ahead.total
