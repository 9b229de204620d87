-- Rows deleted and kept when the sellers of branch 2 go with their tickets and lines.
WITH se AS (SELECT DISTINCT * FROM sellers),
t AS (SELECT DISTINCT * FROM tickets),
l AS (SELECT DISTINCT * FROM ticket_lines),
gs AS (SELECT seller_id FROM se WHERE branch_id = 2),
gt AS (SELECT ticket_id FROM t WHERE seller_id IN (SELECT seller_id FROM gs))
SELECT 'sellers' AS table_name, CAST(COUNT(*) FILTER (WHERE branch_id = 2) AS BIGINT) AS deleted,
       CAST(COUNT(*) FILTER (WHERE branch_id IS DISTINCT FROM 2) AS BIGINT) AS remaining FROM se
UNION ALL
SELECT 'tickets', CAST(COUNT(*) FILTER (WHERE seller_id IN (SELECT seller_id FROM gs)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM gs)) AS BIGINT) FROM t
UNION ALL
SELECT 'ticket_lines', CAST(COUNT(*) FILTER (WHERE ticket_id IN (SELECT ticket_id FROM gt)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE ticket_id NOT IN (SELECT ticket_id FROM gt)) AS BIGINT) FROM l
