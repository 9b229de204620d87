-- The whole stock table after adding the items of pending orders.
WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE status IS NULL OR lower(trim(status)) = 'pendiente'),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
d AS (SELECT stock_id, SUM(qty) AS delta FROM items GROUP BY 1)
SELECT sl.stock_id, sl.branch_id, sl.sku_id, CAST(sl.qty + COALESCE(d.delta, 0) AS BIGINT) AS qty
FROM stock_levels sl LEFT JOIN d USING (stock_id)
ORDER BY stock_id
