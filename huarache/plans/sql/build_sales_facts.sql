-- Ticket lines with their date, branch, product and the shopper's state.
WITH v AS (SELECT model_id, brand_id, UNNEST(variants, recursive := true) FROM models)
SELECT l.ticket_id, l.sku_id, l.qty, l.subtotal, t.sale_date, se.branch_id, t.seller_id, t.shopper_id,
       m.state_code, v.brand_id, v.model_id, v.size, v.colour
FROM (SELECT DISTINCT * FROM ticket_lines) l
JOIN (SELECT DISTINCT * FROM tickets) t USING (ticket_id)
JOIN v ON v.sku_id = l.sku_id
LEFT JOIN sellers se ON se.seller_id = t.seller_id
LEFT JOIN (SELECT DISTINCT * FROM shoppers) sh ON sh.shopper_id = t.shopper_id
LEFT JOIN municipalities m ON m.mun_code = sh.address.mun_code
