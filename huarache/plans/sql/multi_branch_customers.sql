-- Shoppers who bought at more than one branch, branch names in branch id order.
WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT DISTINCT * FROM shoppers),
v AS (SELECT DISTINCT t.shopper_id, se.branch_id, b.name FROM t JOIN sellers se USING (seller_id) JOIN branches b ON b.branch_id = se.branch_id),
g AS (SELECT shopper_id, COUNT(*) AS branches, array_to_string(list(name ORDER BY branch_id), '; ') AS branch_names FROM v GROUP BY shopper_id)
SELECT s.shopper_id, s.first_name || ' ' || s.surname1 || ' ' || s.surname2 AS shopper,
       CAST(g.branches AS BIGINT) AS branches, g.branch_names
FROM g JOIN s USING (shopper_id)
WHERE g.branches > 1
ORDER BY branches DESC, shopper_id
