-- Child values naming no parent row, per relation.
WITH skus AS (SELECT UNNEST(variants, recursive := true) FROM models),
t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT DISTINCT * FROM shoppers),
l AS (SELECT DISTINCT * FROM ticket_lines),
o AS (SELECT DISTINCT * FROM purchase_orders),
f AS (SELECT DISTINCT * FROM po_status_feed),
pc AS (SELECT DISTINCT * FROM population_counts),
items AS (SELECT po_id, UNNEST(lines, recursive := true) FROM o),
c AS (
  SELECT 'tickets.shopper_id' AS child, CAST(shopper_id AS VARCHAR) AS value FROM t WHERE shopper_id IS NOT NULL AND shopper_id NOT IN (SELECT shopper_id FROM s)
  UNION ALL SELECT 'tickets.seller_id', CAST(seller_id AS VARCHAR) FROM t WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers)
  UNION ALL SELECT 'sellers.branch_id', CAST(branch_id AS VARCHAR) FROM sellers WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
  UNION ALL SELECT 'ticket_lines.ticket_id', CAST(ticket_id AS VARCHAR) FROM l WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM t)
  UNION ALL SELECT 'ticket_lines.sku_id', CAST(sku_id AS VARCHAR) FROM l WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM skus)
  UNION ALL SELECT 'stock_levels.sku_id', CAST(sku_id AS VARCHAR) FROM stock_levels WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM skus)
  UNION ALL SELECT 'stock_levels.branch_id', CAST(branch_id AS VARCHAR) FROM stock_levels WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
  UNION ALL SELECT 'purchase_orders.provider_id', CAST(provider_id AS VARCHAR) FROM o WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers)
  UNION ALL SELECT 'purchase_orders.lines.stock_id', CAST(stock_id AS VARCHAR) FROM items WHERE stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM stock_levels)
  UNION ALL SELECT 'po_status_feed.po_id', CAST(po_id AS VARCHAR) FROM f WHERE po_id IS NOT NULL AND po_id NOT IN (SELECT po_id FROM o)
  UNION ALL SELECT 'shoppers.address.mun_code', struct_extract(address, 'mun_code') FROM s
    WHERE struct_extract(address, 'mun_code') IS NOT NULL AND struct_extract(address, 'mun_code') NOT IN (SELECT mun_code FROM municipalities)
  UNION ALL SELECT 'branches.address.mun_code', struct_extract(address, 'mun_code') FROM branches
    WHERE struct_extract(address, 'mun_code') IS NOT NULL AND struct_extract(address, 'mun_code') NOT IN (SELECT mun_code FROM municipalities)
  UNION ALL SELECT 'sellers.address.mun_code', struct_extract(address, 'mun_code') FROM sellers
    WHERE struct_extract(address, 'mun_code') IS NOT NULL AND struct_extract(address, 'mun_code') NOT IN (SELECT mun_code FROM municipalities)
  UNION ALL SELECT 'providers.address.mun_code', struct_extract(address, 'mun_code') FROM providers
    WHERE struct_extract(address, 'mun_code') IS NOT NULL AND struct_extract(address, 'mun_code') NOT IN (SELECT mun_code FROM municipalities)
  UNION ALL SELECT 'population_counts.mun_code', mun_code FROM pc WHERE mun_code IS NOT NULL AND mun_code NOT IN (SELECT mun_code FROM municipalities))
SELECT child, value, CAST(COUNT(*) AS BIGINT) AS rows FROM c GROUP BY child, value ORDER BY child, value
