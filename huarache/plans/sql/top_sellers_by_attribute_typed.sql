-- Top five models, sizes and colours by units, as typed rows.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models),
l AS (SELECT DISTINCT * FROM ticket_lines),
allu AS (SELECT SUM(qty) AS a FROM l),
j AS (SELECT l.qty, k.* FROM l JOIN skus k USING (sku_id)),
g AS (
  SELECT 0 AS section, 'Modelo' AS category, CAST(model_id AS BIGINT) AS id, MAX(model) AS name, SUM(qty) AS units FROM j GROUP BY model_id
  UNION ALL SELECT 1, 'Talla', CAST(size_id AS BIGINT), CAST(MAX(size) AS VARCHAR), SUM(qty) FROM j GROUP BY size_id
  UNION ALL SELECT 2, 'Color', CAST(colour_id AS BIGINT), MAX(colour), SUM(qty) FROM j GROUP BY colour_id),
r AS (SELECT g.*, row_number() OVER (PARTITION BY section ORDER BY units DESC, id) AS rk FROM g)
SELECT category, CAST(rk AS INTEGER) AS rank, id, name, CAST(units AS BIGINT) AS units,
       CAST(CAST((20000 * units + a) // (2 * a) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM r, allu WHERE rk <= 5
ORDER BY section, rank
