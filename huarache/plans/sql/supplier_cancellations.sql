-- Cancellations per provider, an order counted once per item (or once with no items).
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
c AS (
  SELECT provider_id, order_date,
         CASE WHEN status IS NULL THEN 'pendiente' ELSE lower(trim(status)) END AS st,
         greatest(len(lines), 1) AS w,
         COALESCE(list_sum(list_transform(lines, lambda x: COALESCE(x.qty, 0))), 0) AS units
  FROM o),
agg AS (
  SELECT provider_id,
         SUM(w) AS orders,
         SUM(CASE WHEN st = 'cancelado' THEN w ELSE 0 END) AS cancelled,
         SUM(CASE WHEN st = 'cancelado' AND date_diff('day', order_date, DATE '2026-01-01') <= 180 THEN units ELSE 0 END) AS units
  FROM c GROUP BY provider_id)
SELECT a.provider_id, p.name AS provider,
       CAST(a.orders AS BIGINT) AS orders,
       CAST(a.cancelled AS BIGINT) AS cancelled,
       CAST(CAST(CAST((20000 * a.cancelled + a.orders) // (2 * a.orders) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS VARCHAR) || '%' AS pct,
       CAST(a.units AS BIGINT) AS units
FROM agg a JOIN providers p USING (provider_id)
WHERE a.cancelled > 0
ORDER BY pct, provider_id
