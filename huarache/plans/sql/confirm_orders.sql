-- Stock rows changed by confirming every pending order.
WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE status IS NULL OR lower(trim(status)) = 'pendiente'),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
ips AS (SELECT po_id, stock_id, SUM(qty) AS added FROM items GROUP BY 1, 2),
up AS (SELECT ips.*, sl.branch_id, sl.sku_id, sl.qty AS qty_before FROM ips JOIN stock_levels sl ON sl.stock_id = ips.stock_id)
SELECT stock_id, MAX(branch_id) AS branch_id, MAX(sku_id) AS sku_id, CAST(MAX(qty_before) AS INTEGER) AS qty_before,
       CAST(MAX(qty_before) + SUM(added) AS BIGINT) AS qty_after, CAST(COUNT(*) AS BIGINT) AS orders
FROM up GROUP BY stock_id HAVING SUM(added) <> 0 ORDER BY stock_id
