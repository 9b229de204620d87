-- The ten SKUs with the most units sold.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models),
l AS (SELECT DISTINCT * FROM ticket_lines),
t AS (SELECT DISTINCT * FROM tickets),
per AS (SELECT l.sku_id, SUM(l.qty) AS units, COUNT(DISTINCT l.ticket_id) AS tickets,
               MIN(t.sale_date) AS first_sale, MAX(t.sale_date) AS last_sale
        FROM l LEFT JOIN t USING (ticket_id) GROUP BY 1),
x AS (SELECT k.sku_id, k.model, k.colour, k.size, COALESCE(per.units, 0) AS units, COALESCE(per.tickets, 0) AS tickets,
             per.first_sale, per.last_sale
      FROM skus k LEFT JOIN per USING (sku_id))
SELECT sku_id, model, colour, size, CAST(units AS BIGINT) AS units, CAST(tickets AS BIGINT) AS tickets,
       CASE WHEN tickets = 0 THEN 0.0
            ELSE sign(units) * CAST((20000 * abs(units) + tickets) // (2 * tickets) AS DOUBLE) / 10000 END AS units_per_ticket,
       first_sale, last_sale
FROM x ORDER BY units DESC, sku_id LIMIT 10
