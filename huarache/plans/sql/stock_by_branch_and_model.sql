-- Stock per branch and model with the number of empty stock rows.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models)
SELECT sl.branch_id, k.model_id, b.name AS branch, MAX(k.model) AS model, CAST(COUNT(*) AS BIGINT) AS skus,
       CAST(SUM(sl.qty) AS BIGINT) AS qty, CAST(COUNT(*) FILTER (WHERE sl.qty = 0) AS BIGINT) AS zero_rows
FROM stock_levels sl JOIN skus k USING (sku_id) LEFT JOIN branches b ON b.branch_id = sl.branch_id
GROUP BY sl.branch_id, k.model_id, b.name
ORDER BY branch_id, model_id
