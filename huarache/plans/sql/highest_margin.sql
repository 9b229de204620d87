-- The ten purchase items with the highest markup of list price over cost.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models),
o AS (SELECT DISTINCT * FROM purchase_orders),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
l AS (SELECT DISTINCT * FROM ticket_lines),
mu AS (SELECT k.model_id, SUM(l.qty) AS units FROM l JOIN skus k USING (sku_id) GROUP BY 1 HAVING SUM(l.qty) IS NOT NULL),
allu AS (SELECT SUM(qty) AS a FROM l),
x AS (
  SELECT k.model_id, k.model, i.unit_cost AS cost, k.list_price AS price,
         CASE WHEN i.unit_cost = 0 THEN NULL
              ELSE CAST(k.list_price - i.unit_cost AS DOUBLE) / CAST(i.unit_cost AS DOUBLE) * 100 END AS margin,
         CAST(CAST(CAST((20000 * mu.units + allu.a) // (2 * allu.a) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS VARCHAR) || '%' AS sales_pct,
         i.po_id, i.stock_id
  FROM items i JOIN stock_levels sl USING (stock_id) JOIN skus k USING (sku_id) JOIN mu USING (model_id) CROSS JOIN allu)
SELECT model_id, model, cost, price, margin, sales_pct FROM x
ORDER BY margin DESC NULLS LAST, model_id, po_id, stock_id
LIMIT 10
