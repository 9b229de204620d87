-- Tickets whose total is missing or differs from the sum of their line subtotals.
WITH t AS (SELECT DISTINCT * FROM tickets),
l AS (SELECT DISTINCT * FROM ticket_lines),
lt AS (SELECT ticket_id, SUM(subtotal) AS s FROM l GROUP BY 1),
x AS (SELECT t.ticket_id, t.total, CAST(COALESCE(lt.s, 0) AS DECIMAL(22, 2)) AS lines_total FROM t LEFT JOIN lt USING (ticket_id))
SELECT ticket_id, total, lines_total, CAST(total - lines_total AS DECIMAL(23, 2)) AS difference
FROM x WHERE total IS NULL OR total <> lines_total
ORDER BY ticket_id
