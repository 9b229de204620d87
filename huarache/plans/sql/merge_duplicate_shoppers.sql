-- Shoppers merged into the lowest id with the same e-mail address, and the tickets each one brings.
WITH s AS (SELECT DISTINCT shopper_id, lower(strip_accents(email)) AS address FROM shoppers WHERE trim(email) <> ''),
k AS (SELECT shopper_id, MIN(shopper_id) OVER (PARTITION BY address) AS kept_id FROM s),
t AS (SELECT shopper_id, COUNT(DISTINCT ticket_id) AS tickets FROM tickets GROUP BY 1)
SELECT k.shopper_id, k.kept_id, COALESCE(t.tickets, 0) AS tickets
FROM k LEFT JOIN t USING (shopper_id) WHERE k.shopper_id > k.kept_id
