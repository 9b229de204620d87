-- Ticket lines whose subtotal is not quantity times list price, or whose SKU is unknown.
WITH skus AS (SELECT model_id, name AS model, list_price, UNNEST(variants, recursive := true) FROM models),
l AS (SELECT DISTINCT * FROM ticket_lines),
x AS (SELECT l.*, CAST(l.qty * k.list_price AS DECIMAL(23, 2)) AS expected FROM l LEFT JOIN skus k USING (sku_id))
SELECT ticket_id, sku_id, qty, subtotal, expected FROM x WHERE expected IS NULL OR subtotal <> expected
