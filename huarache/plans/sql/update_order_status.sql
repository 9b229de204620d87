-- Pending orders set to Confirmado, with the status before and after.
WITH o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT po_id, status AS status_before,
       CASE WHEN status IS NULL OR lower(trim(status)) = 'pendiente' THEN 'Confirmado' ELSE status END AS status_after,
       (status IS NULL OR lower(trim(status)) = 'pendiente') AS changed
FROM o ORDER BY po_id
