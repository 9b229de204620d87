-- Order items that block deleting branch 2.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o)
SELECT po_id, stock_id, CAST(COUNT(*) AS BIGINT) AS items
FROM items WHERE stock_id IN (SELECT stock_id FROM stock_levels WHERE branch_id = 2)
GROUP BY po_id, stock_id ORDER BY po_id, stock_id
