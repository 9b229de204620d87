-- Per branch and model: stock on hand, units sold there in the last 90 days, days of cover.
WITH skus AS (SELECT model_id, name AS model, UNNEST(variants, recursive := true) FROM models),
t AS (SELECT DISTINCT * FROM tickets
      WHERE date_diff('day', sale_date, DATE '2026-01-01') < 90 AND sale_date <= DATE '2026-01-01'),
l AS (SELECT DISTINCT * FROM ticket_lines),
sold AS (SELECT se.branch_id, k.model_id, SUM(l.qty) AS units
         FROM l JOIN t USING (ticket_id) JOIN sellers se ON se.seller_id = t.seller_id JOIN skus k ON k.sku_id = l.sku_id
         GROUP BY 1, 2),
st AS (SELECT sl.branch_id, k.model_id, MAX(k.model) AS model, SUM(sl.qty) AS on_hand
       FROM stock_levels sl JOIN skus k USING (sku_id) GROUP BY 1, 2)
SELECT st.branch_id, st.model_id, b.name AS branch, st.model, CAST(st.on_hand AS BIGINT) AS on_hand,
       CAST(COALESCE(sold.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN COALESCE(sold.units, 0) > 0 THEN CAST(st.on_hand AS DOUBLE) * 90 / CAST(sold.units AS DOUBLE) END AS days_of_cover
FROM st LEFT JOIN sold USING (branch_id, model_id) LEFT JOIN branches b ON b.branch_id = st.branch_id
ORDER BY branch_id, model_id
