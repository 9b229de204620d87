-- Rows read, repeats dropped, rows quarantined and rows written per table.
WITH skus AS (SELECT UNNEST(variants, recursive := true) FROM models),
t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT DISTINCT * FROM shoppers),
l AS (SELECT DISTINCT * FROM ticket_lines),
o AS (SELECT DISTINCT * FROM purchase_orders),
f AS (SELECT DISTINCT * FROM po_status_feed),
bad_orders AS (SELECT DISTINCT po_id FROM (SELECT po_id, UNNEST(lines, recursive := true) FROM o) i
               WHERE stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM stock_levels)),
q AS (
  SELECT 'tickets' AS table_name, COUNT(*) AS n FROM t
    WHERE (shopper_id IS NOT NULL AND shopper_id NOT IN (SELECT shopper_id FROM s))
       OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers))
  UNION ALL SELECT 'ticket_lines', COUNT(*) FROM l
    WHERE (ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM t))
       OR (sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM skus))
  UNION ALL SELECT 'purchase_orders', COUNT(*) FROM o
    WHERE po_id IN (SELECT po_id FROM bad_orders)
       OR (status IS NOT NULL AND lower(trim(status)) NOT IN ('pendiente', 'confirmado', 'en camino', 'recibido', 'cancelado'))
  UNION ALL SELECT 'po_status_feed', COUNT(*) FROM f
    WHERE (po_id IS NOT NULL AND po_id NOT IN (SELECT po_id FROM o))
       OR lower(trim(status)) NOT IN ('pendiente', 'confirmado', 'en camino', 'recibido', 'cancelado')),
counts AS (
  SELECT 'municipalities' AS table_name, (SELECT COUNT(*) FROM municipalities) AS rows_read, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM municipalities)) AS kept
  UNION ALL SELECT 'branches', (SELECT COUNT(*) FROM branches), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM branches))
  UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers))
  UNION ALL SELECT 'providers', (SELECT COUNT(*) FROM providers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM providers))
  UNION ALL SELECT 'models', (SELECT COUNT(*) FROM models), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM models))
  UNION ALL SELECT 'stock_levels', (SELECT COUNT(*) FROM stock_levels), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_levels))
  UNION ALL SELECT 'shoppers', (SELECT COUNT(*) FROM shoppers), (SELECT COUNT(*) FROM s)
  UNION ALL SELECT 'tickets', (SELECT COUNT(*) FROM tickets), (SELECT COUNT(*) FROM t)
  UNION ALL SELECT 'ticket_lines', (SELECT COUNT(*) FROM ticket_lines), (SELECT COUNT(*) FROM l)
  UNION ALL SELECT 'purchase_orders', (SELECT COUNT(*) FROM purchase_orders), (SELECT COUNT(*) FROM o)
  UNION ALL SELECT 'po_status_feed', (SELECT COUNT(*) FROM po_status_feed), (SELECT COUNT(*) FROM f)
  UNION ALL SELECT 'population_counts', (SELECT COUNT(*) FROM population_counts), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM population_counts)))
SELECT c.table_name, CAST(c.rows_read AS BIGINT) AS rows_read, CAST(c.rows_read - c.kept AS BIGINT) AS repeats_dropped,
       CAST(COALESCE(q.n, 0) AS BIGINT) AS quarantined, CAST(c.kept - COALESCE(q.n, 0) AS BIGINT) AS rows_written
FROM counts c LEFT JOIN q USING (table_name)
ORDER BY c.table_name
