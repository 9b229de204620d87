-- Orders, items, units and cost per provider and canonical status.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
c AS (
  SELECT provider_id,
         CASE WHEN status IS NULL THEN 'Pendiente'
              WHEN lower(trim(status)) = 'pendiente' THEN 'Pendiente'
              WHEN lower(trim(status)) = 'confirmado' THEN 'Confirmado'
              WHEN lower(trim(status)) = 'en camino' THEN 'En camino'
              WHEN lower(trim(status)) = 'recibido' THEN 'Recibido'
              WHEN lower(trim(status)) = 'cancelado' THEN 'Cancelado'
              ELSE trim(status) END AS status,
         len(lines) AS items,
         COALESCE(list_sum(list_transform(lines, lambda x: COALESCE(x.qty, 0))), 0) AS units,
         COALESCE(list_sum(list_transform(lines, lambda x: COALESCE(x.qty * x.unit_cost, 0))), 0) AS cost
  FROM o)
SELECT c.provider_id, c.status, p.name AS provider, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(items) AS BIGINT) AS items,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(cost) AS DECIMAL(33, 2)) AS cost
FROM c LEFT JOIN providers p USING (provider_id)
GROUP BY c.provider_id, c.status, p.name
ORDER BY provider_id, status
