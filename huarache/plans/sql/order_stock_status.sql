-- Each purchase-order item beside the current quantity of its stock row.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
items AS (SELECT po_id, order_date, status, UNNEST(lines, recursive := true) FROM o)
SELECT i.order_date, i.stock_id, i.po_id, i.qty AS ordered, i.status, sl.qty AS on_hand
FROM items i JOIN stock_levels sl ON sl.stock_id = i.stock_id
