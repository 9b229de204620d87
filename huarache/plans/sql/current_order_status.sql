-- Every order's status after the valid feed events, in seq order.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
os AS (SELECT po_id, CASE WHEN status IS NULL THEN 'Pendiente' ELSE CASE lower(trim(status)) WHEN 'pendiente' THEN 'Pendiente' WHEN 'confirmado' THEN 'Confirmado' WHEN 'en camino' THEN 'En camino' WHEN 'recibido' THEN 'Recibido' WHEN 'cancelado' THEN 'Cancelado' END END AS snap FROM o),
v AS (SELECT f.po_id, f.seq, CASE lower(trim(status)) WHEN 'pendiente' THEN 'Pendiente' WHEN 'confirmado' THEN 'Confirmado' WHEN 'en camino' THEN 'En camino' WHEN 'recibido' THEN 'Recibido' WHEN 'cancelado' THEN 'Cancelado' END AS status, f.event_ts, f.actor, os.snap
      FROM (SELECT DISTINCT * FROM po_status_feed) f JOIN os USING (po_id)
      WHERE lower(trim(f.status)) IN ('pendiente', 'confirmado', 'en camino', 'recibido', 'cancelado')),
tr AS (SELECT *, COALESCE(lag(status) OVER (PARTITION BY po_id ORDER BY seq), snap) AS prev FROM v),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
ips AS (SELECT po_id, stock_id, SUM(qty) AS added FROM items GROUP BY 1, 2),
last AS (SELECT po_id, COUNT(*) AS changes, arg_max(status, seq) AS cur, arg_max(event_ts, seq) AS ts FROM v GROUP BY 1)
SELECT os.po_id, os.snap AS snapshot_status, COALESCE(last.cur, os.snap) AS current_status,
       CAST(COALESCE(last.changes, 0) AS BIGINT) AS changes, last.ts AS last_event_ts
FROM os LEFT JOIN last USING (po_id)
ORDER BY po_id
