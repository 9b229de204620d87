-- Orders with an omitted status filled with Pendiente.
WITH o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT po_id, provider_id, order_date, COALESCE(status, 'Pendiente') AS status, CAST(len(lines) AS INTEGER) AS items
FROM o ORDER BY po_id
