-- Each seller's yearly revenue, its share of the branch's revenue, and its rank in the branch.
WITH t AS (SELECT DISTINCT * FROM tickets),
per AS (SELECT year(t.sale_date) AS year, t.seller_id, se.branch_id, CAST(COALESCE(SUM(t.total), 0) AS DECIMAL(22, 2)) AS revenue
        FROM t JOIN sellers se USING (seller_id) GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, seller_id, branch_id, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY branch_id, year) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY branch_id, year) AS DOUBLE) END AS share,
       CAST(rank() OVER (PARTITION BY branch_id, year ORDER BY revenue DESC) AS BIGINT) AS rank
FROM per ORDER BY year, branch_id, rank, seller_id
