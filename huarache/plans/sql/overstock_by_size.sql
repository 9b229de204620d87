-- Stock-to-sales ratio per size, the size label from the sales side, risk on the rounded ratio.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models),
st AS (SELECT k.size_id, MAX(k.size) AS size, SUM(sl.qty) AS stock_total FROM stock_levels sl JOIN skus k USING (sku_id) GROUP BY 1),
sold AS (SELECT k.size_id, MAX(k.size) AS size, SUM(l.qty) AS units_sold FROM (SELECT DISTINCT * FROM ticket_lines) l JOIN skus k USING (sku_id) GROUP BY 1),
r AS (
  SELECT st.size_id, sold.size AS size, sold.units_sold, st.stock_total,
         CASE WHEN sold.units_sold IS NULL OR sold.units_sold = 0 THEN NULL
              ELSE CAST(sign(st.stock_total) * sign(sold.units_sold)
                        * CAST((200 * abs(st.stock_total) + abs(sold.units_sold)) // (2 * abs(sold.units_sold)) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2))
         END AS ratio
  FROM st LEFT JOIN sold USING (size_id))
SELECT CAST(size_id AS INTEGER) AS size_id, CAST(size AS DECIMAL(3, 1)) AS size, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(stock_total AS BIGINT) AS stock_total, ratio, CASE WHEN ratio IS NULL THEN 'SIN DATOS' WHEN ratio > 5 THEN 'ALTO RIESGO' ELSE 'BAJO RIESGO' END AS risk
FROM r ORDER BY ratio DESC NULLS LAST, size_id
