-- Stock rows changed by feed confirmations from Pendiente to Confirmado.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
os AS (SELECT po_id, CASE WHEN status IS NULL THEN 'Pendiente' ELSE CASE lower(trim(status)) WHEN 'pendiente' THEN 'Pendiente' WHEN 'confirmado' THEN 'Confirmado' WHEN 'en camino' THEN 'En camino' WHEN 'recibido' THEN 'Recibido' WHEN 'cancelado' THEN 'Cancelado' END END AS snap FROM o),
v AS (SELECT f.po_id, f.seq, CASE lower(trim(status)) WHEN 'pendiente' THEN 'Pendiente' WHEN 'confirmado' THEN 'Confirmado' WHEN 'en camino' THEN 'En camino' WHEN 'recibido' THEN 'Recibido' WHEN 'cancelado' THEN 'Cancelado' END AS status, f.event_ts, f.actor, os.snap
      FROM (SELECT DISTINCT * FROM po_status_feed) f JOIN os USING (po_id)
      WHERE lower(trim(f.status)) IN ('pendiente', 'confirmado', 'en camino', 'recibido', 'cancelado')),
tr AS (SELECT *, COALESCE(lag(status) OVER (PARTITION BY po_id ORDER BY seq), snap) AS prev FROM v),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
ips AS (SELECT po_id, stock_id, SUM(qty) AS added FROM items GROUP BY 1, 2),
c AS (SELECT * FROM tr WHERE prev = 'Pendiente' AND status = 'Confirmado'),
up AS (SELECT ips.stock_id, ips.added, sl.qty AS qty_before FROM c JOIN ips USING (po_id) JOIN stock_levels sl ON sl.stock_id = ips.stock_id)
SELECT stock_id, CAST(MAX(qty_before) AS INTEGER) AS qty_before, CAST(MAX(qty_before) + SUM(added) AS BIGINT) AS qty_after
FROM up GROUP BY stock_id HAVING SUM(added) <> 0 ORDER BY stock_id
