-- The ten models with the highest markup over quantity-weighted cost.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models),
o AS (SELECT DISTINCT * FROM purchase_orders),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
l AS (SELECT DISTINCT * FROM ticket_lines),
mu AS (SELECT k.model_id, SUM(l.qty) AS units FROM l JOIN skus k USING (sku_id) GROUP BY 1 HAVING SUM(l.qty) IS NOT NULL),
allu AS (SELECT SUM(qty) AS a FROM l),
g AS (
  SELECT k.model_id, MAX(k.model) AS model, MAX(k.list_price) AS price,
         CASE WHEN SUM(i.qty) = 0 THEN NULL ELSE CAST(SUM(i.qty * i.unit_cost) AS DOUBLE) / CAST(SUM(i.qty) AS DOUBLE) END AS cost
  FROM items i JOIN stock_levels sl USING (stock_id) JOIN skus k USING (sku_id)
  WHERE k.model_id IN (SELECT model_id FROM mu)
  GROUP BY k.model_id)
SELECT g.model_id, g.model, g.cost, g.price,
       CASE WHEN g.cost = 0 THEN NULL ELSE (CAST(g.price AS DOUBLE) - g.cost) / g.cost * 100 END AS margin,
       CAST(mu.units AS DOUBLE) * 100 / CAST(allu.a AS DOUBLE) AS sales_pct
FROM g JOIN mu USING (model_id) CROSS JOIN allu
ORDER BY margin DESC NULLS LAST, model_id
LIMIT 10
