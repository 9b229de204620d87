-- Models with stock rows at the largest quantity and no recent sales.
WITH skus AS (SELECT model_id, name AS model, UNNEST(variants, recursive := true) FROM models),
st AS (SELECT sl.stock_id, sl.qty, k.model_id, k.model, k.sku_id, k.size, k.colour FROM stock_levels sl JOIN skus k USING (sku_id)),
recent AS (
  SELECT l.sku_id
  FROM (SELECT DISTINCT * FROM ticket_lines) l JOIN (SELECT DISTINCT * FROM tickets) t USING (ticket_id)
  WHERE date_diff('day', t.sale_date, DATE '2026-01-01') < 180
  GROUP BY l.sku_id HAVING SUM(l.qty) > 0),
q AS (SELECT * FROM st WHERE qty = (SELECT MAX(qty) FROM st) AND sku_id NOT IN (SELECT sku_id FROM recent))
SELECT arg_min(model, model_id) AS model,
       list_sort(list({'size': size, 'colour': colour})) AS variants,
       CAST(SUM(qty) AS BIGINT) AS stock
FROM q GROUP BY lower(strip_accents(model))
ORDER BY model
