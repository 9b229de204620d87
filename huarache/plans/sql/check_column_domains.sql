-- Stored values breaking the declared column rules.
WITH s AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT DISTINCT * FROM purchase_orders),
f AS (SELECT DISTINCT * FROM po_status_feed),
l AS (SELECT DISTINCT * FROM ticket_lines),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
statuses AS (SELECT UNNEST(['Pendiente', 'Confirmado', 'En camino', 'Recibido', 'Cancelado']) AS st)
SELECT 'shoppers' AS table_name, 'surname2' AS column_name, 'not_null' AS rule, CAST(shopper_id AS VARCHAR) AS row_key, NULL::VARCHAR AS value FROM s WHERE surname2 IS NULL
UNION ALL SELECT 'shoppers', 'birth_date', 'not_null', CAST(shopper_id AS VARCHAR), NULL FROM s WHERE birth_date IS NULL
UNION ALL SELECT 'shoppers', 'phone', 'not_null', CAST(shopper_id AS VARCHAR), NULL FROM s WHERE phone IS NULL
UNION ALL SELECT 'shoppers', 'sex', 'not_null', CAST(shopper_id AS VARCHAR), NULL FROM s WHERE sex IS NULL
UNION ALL SELECT 'shoppers', 'email', 'not_null', CAST(shopper_id AS VARCHAR), NULL FROM s WHERE email IS NULL
UNION ALL SELECT 'shoppers', 'address', 'not_null', CAST(shopper_id AS VARCHAR), NULL FROM s WHERE address IS NULL
UNION ALL SELECT 'shoppers', 'sex', 'enum', CAST(shopper_id AS VARCHAR), sex FROM s WHERE sex IS NOT NULL AND sex NOT IN ('F', 'M')
UNION ALL SELECT 'shoppers', 'first_name', 'length', CAST(shopper_id AS VARCHAR), first_name FROM s WHERE length(first_name) > 30
UNION ALL SELECT 'shoppers', 'surname1', 'length', CAST(shopper_id AS VARCHAR), surname1 FROM s WHERE length(surname1) > 30
UNION ALL SELECT 'shoppers', 'surname2', 'length', CAST(shopper_id AS VARCHAR), surname2 FROM s WHERE length(surname2) > 30
UNION ALL SELECT 'shoppers', 'email', 'length', CAST(shopper_id AS VARCHAR), email FROM s WHERE length(email) > 100
UNION ALL SELECT 'shoppers', 'address.street', 'length', CAST(shopper_id AS VARCHAR), struct_extract(address, 'street') FROM s WHERE length(struct_extract(address, 'street')) > 150
UNION ALL SELECT 'shoppers', 'address.neighbourhood', 'length', CAST(shopper_id AS VARCHAR), struct_extract(address, 'neighbourhood') FROM s WHERE length(struct_extract(address, 'neighbourhood')) > 150
UNION ALL SELECT 'shoppers', 'address.ext_no', 'length', CAST(shopper_id AS VARCHAR), struct_extract(address, 'ext_no') FROM s WHERE length(struct_extract(address, 'ext_no')) > 10
UNION ALL SELECT 'shoppers', 'address.int_no', 'length', CAST(shopper_id AS VARCHAR), struct_extract(address, 'int_no') FROM s WHERE length(struct_extract(address, 'int_no')) > 10
UNION ALL SELECT 'purchase_orders', 'status', 'enum', CAST(po_id AS VARCHAR), status FROM o WHERE status IS NOT NULL AND status NOT IN (SELECT st FROM statuses)
UNION ALL SELECT 'purchase_orders', 'lines.qty', 'range', CAST(po_id AS VARCHAR), CAST(qty AS VARCHAR) FROM items WHERE qty < -32768 OR qty > 32767
UNION ALL SELECT 'po_status_feed', 'status', 'enum', CAST(po_id AS VARCHAR), status FROM f WHERE status IS NOT NULL AND status NOT IN (SELECT st FROM statuses)
UNION ALL SELECT 'ticket_lines', 'qty', 'range', CAST(ticket_id AS VARCHAR), CAST(qty AS VARCHAR) FROM l WHERE qty < -32768 OR qty > 32767
UNION ALL SELECT 'stock_levels', 'qty', 'range', CAST(stock_id AS VARCHAR), CAST(qty AS VARCHAR) FROM stock_levels WHERE qty < 0 OR qty > 32767
UNION ALL SELECT 'models', 'name', 'length', CAST(model_id AS VARCHAR), name FROM models WHERE length(name) > 40
