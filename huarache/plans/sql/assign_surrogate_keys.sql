-- Consecutive ids for the distinct ticket lines in (ticket_id, sku_id, qty, subtotal) order.
WITH l AS (SELECT DISTINCT * FROM ticket_lines)
SELECT ticket_id, sku_id, qty, subtotal, CAST(row_number() OVER (ORDER BY ticket_id, sku_id, qty, subtotal) AS BIGINT) AS line_id
FROM l ORDER BY line_id
