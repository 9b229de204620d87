-- Key values held by more than one stored row, and rows with a null key part.
WITH k AS (
  SELECT 'municipalities' AS table_name, CAST(mun_code AS VARCHAR) AS key_value FROM municipalities
  UNION ALL SELECT 'branches', CAST(branch_id AS VARCHAR) FROM branches
  UNION ALL SELECT 'sellers', CAST(seller_id AS VARCHAR) FROM sellers
  UNION ALL SELECT 'providers', CAST(provider_id AS VARCHAR) FROM providers
  UNION ALL SELECT 'models', CAST(model_id AS VARCHAR) FROM models
  UNION ALL SELECT 'models.variants', CAST(sku_id AS VARCHAR) FROM (SELECT UNNEST(variants, recursive := true) FROM models)
  UNION ALL SELECT 'stock_levels', CAST(stock_id AS VARCHAR) FROM stock_levels
  UNION ALL SELECT 'shoppers', CAST(shopper_id AS VARCHAR) FROM shoppers
  UNION ALL SELECT 'tickets', CAST(ticket_id AS VARCHAR) FROM tickets
  UNION ALL SELECT 'ticket_lines', CASE WHEN ticket_id IS NULL OR sku_id IS NULL THEN NULL
                                        ELSE CAST(ticket_id AS VARCHAR) || '|' || CAST(sku_id AS VARCHAR) END FROM ticket_lines
  UNION ALL SELECT 'purchase_orders', CAST(po_id AS VARCHAR) FROM purchase_orders
  UNION ALL SELECT 'po_status_feed', CAST(seq AS VARCHAR) FROM po_status_feed)
SELECT table_name, key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM k GROUP BY table_name, key_value
HAVING COUNT(*) > 1 OR key_value IS NULL
ORDER BY table_name, key_value
