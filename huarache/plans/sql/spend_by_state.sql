-- Buyers, tickets and spend per state of residence.
WITH t AS (SELECT DISTINCT * FROM tickets),
s AS (SELECT DISTINCT * FROM shoppers),
x AS (SELECT m.state_code, m.state_name, t.shopper_id, t.ticket_id, t.total
      FROM t JOIN s USING (shopper_id) JOIN municipalities m ON m.mun_code = struct_extract(s.address, 'mun_code'))
SELECT state_code, MAX(state_name) AS state, CAST(COUNT(DISTINCT shopper_id) AS BIGINT) AS buyers,
       CAST(COUNT(*) AS BIGINT) AS tickets, CAST(SUM(total) AS DECIMAL(22, 2)) AS spend
FROM x GROUP BY state_code ORDER BY state_code
