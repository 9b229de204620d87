-- Top five models, sizes and colours by percent text, stacked as text with blank rows.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models),
l AS (SELECT DISTINCT * FROM ticket_lines),
allu AS (SELECT SUM(qty) AS a FROM l),
j AS (SELECT l.qty, k.* FROM l JOIN skus k USING (sku_id)),
g AS (
  SELECT 0 AS section, 'Modelo' AS category, CAST(model_id AS BIGINT) AS id, MAX(model) AS name, SUM(qty) AS units FROM j GROUP BY model_id
  UNION ALL SELECT 1, 'Talla', CAST(size_id AS BIGINT), CAST(MAX(size) AS VARCHAR), SUM(qty) FROM j GROUP BY size_id
  UNION ALL SELECT 2, 'Color', CAST(colour_id AS BIGINT), MAX(colour), SUM(qty) FROM j GROUP BY colour_id),
p AS (SELECT g.*, CAST(CAST(CAST((20000 * units + a) // (2 * a) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS VARCHAR) || '%' AS pct FROM g, allu),
r AS (SELECT p.*, row_number() OVER (PARTITION BY section ORDER BY pct DESC, id) AS rk FROM p)
SELECT CAST(section * 6 + rk AS INTEGER) AS row_no, category, CAST(id AS VARCHAR) AS id, name, CAST(units AS VARCHAR) AS units, pct
FROM r WHERE rk <= 5
UNION ALL SELECT 6, '', '', '', '', ''
UNION ALL SELECT 12, '', '', '', '', ''
ORDER BY row_no
