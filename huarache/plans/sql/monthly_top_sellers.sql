-- Seller totals per month of 2025 equal to the maximum of any month.
WITH t AS (SELECT DISTINCT * FROM tickets WHERE sale_date >= DATE '2025-01-01' AND sale_date < DATE '2026-01-01'),
p AS (SELECT month(sale_date) AS month_no, seller_id, SUM(total) AS total FROM t GROUP BY 1, 2 HAVING SUM(total) IS NOT NULL),
j AS (SELECT p.*, concat_ws(' ', s.first_name, s.surname1, s.surname2) AS seller FROM p JOIN sellers s USING (seller_id)),
mx AS (SELECT month_no, MAX(total) AS best FROM j GROUP BY 1)
SELECT strftime(make_date(2025, month_no, 1), '%b') AS month, seller, CAST(total AS DECIMAL(22, 2)) AS total
FROM j WHERE total IN (SELECT best FROM mx)
ORDER BY month_no, total DESC, seller_id
