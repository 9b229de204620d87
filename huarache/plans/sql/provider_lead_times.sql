-- Per provider: received orders and days from order date to the first valid Recibido event.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
f AS (SELECT DISTINCT * FROM po_status_feed WHERE lower(trim(status)) = 'recibido'),
first_r AS (SELECT f.po_id, arg_min(f.event_ts, f.seq) AS received FROM f JOIN o USING (po_id) GROUP BY f.po_id),
lead AS (SELECT o.provider_id, date_diff('day', o.order_date, CAST(r.received AS DATE)) AS days FROM first_r r JOIN o USING (po_id))
SELECT l.provider_id, p.name AS provider, CAST(COUNT(*) AS BIGINT) AS received_orders, CAST(AVG(days) AS DOUBLE) AS mean_days,
       CAST(MIN(days) AS INTEGER) AS fastest_days, CAST(MAX(days) AS INTEGER) AS slowest_days
FROM lead l LEFT JOIN providers p USING (provider_id)
GROUP BY l.provider_id, p.name
ORDER BY provider_id
