-- Tickets, revenue, units and buyers per branch and month.
WITH t AS (SELECT DISTINCT * FROM tickets),
l AS (SELECT DISTINCT * FROM ticket_lines),
u AS (SELECT ticket_id, SUM(qty) AS units FROM l GROUP BY 1),
x AS (SELECT se.branch_id, CAST(date_trunc('month', t.sale_date) AS DATE) AS month, t.ticket_id, t.total, t.shopper_id, u.units
      FROM t JOIN sellers se USING (seller_id) LEFT JOIN u USING (ticket_id))
SELECT x.branch_id, b.name AS branch, x.month, CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(SUM(x.total) AS DECIMAL(22, 2)) AS revenue, CAST(COALESCE(SUM(x.units), 0) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT x.shopper_id) AS BIGINT) AS buyers
FROM x LEFT JOIN branches b USING (branch_id)
GROUP BY x.branch_id, b.name, x.month
ORDER BY branch_id, month
