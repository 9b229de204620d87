-- Stock rows whose quantity changes when each SKU's stock is shared by the last 90 days' sales.
WITH t AS (SELECT DISTINCT ticket_id, seller_id FROM tickets
           WHERE sale_date BETWEEN DATE '2026-01-01' - 90 AND DATE '2026-01-01' - 1),
u AS (SELECT se.branch_id, l.sku_id, SUM(l.qty) AS units FROM (SELECT DISTINCT * FROM ticket_lines) l
      JOIN t USING (ticket_id) JOIN sellers se USING (seller_id) GROUP BY 1, 2),
s AS (SELECT sl.*, CAST(GREATEST(COALESCE(u.units, 0), 0) AS BIGINT) AS sold
      FROM stock_levels sl LEFT JOIN u ON u.branch_id = sl.branch_id AND u.sku_id = sl.sku_id),
w AS (SELECT *, CAST(SUM(qty) OVER (PARTITION BY sku_id) AS BIGINT) AS stock,
             CAST(SUM(sold) OVER (PARTITION BY sku_id) AS BIGINT) AS all_sold FROM s),
f AS (SELECT *, stock * sold // all_sold AS share, stock * sold % all_sold AS cut FROM w WHERE all_sold > 0),
r AS (SELECT *, stock - CAST(SUM(share) OVER (PARTITION BY sku_id) AS BIGINT) AS left_over,
             ROW_NUMBER() OVER (PARTITION BY sku_id ORDER BY cut DESC, branch_id) AS place FROM f),
g AS (SELECT *, share + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS target FROM r)
SELECT stock_id, branch_id, sku_id, sold, qty, target, target - qty AS move FROM g WHERE target <> qty
