-- Stock per branch of SKUs whose model contains 'botin' and whose size text contains '2'.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models)
SELECT k.model, k.colour, k.size, sl.qty AS quantity, b.name AS branch
FROM stock_levels sl JOIN skus k USING (sku_id) JOIN branches b USING (branch_id)
WHERE lower(strip_accents(k.model)) LIKE '%botin%'
  AND lower(strip_accents(k.colour)) LIKE '%%'
  AND CAST(k.size AS VARCHAR) LIKE '%2%'
ORDER BY model, colour, size, branch
