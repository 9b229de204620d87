-- Pairs of models on one ticket: tickets with both, with each, and their ratio to chance.
WITH v AS (SELECT model_id, UNNEST(variants, recursive := true) FROM models),
p AS (SELECT DISTINCT l.ticket_id, v.model_id FROM ticket_lines l JOIN v ON v.sku_id = l.sku_id
      WHERE l.qty > 0 AND l.ticket_id IN (SELECT ticket_id FROM tickets)),
c AS (SELECT model_id, COUNT(*) AS n FROM p GROUP BY 1),
pairs AS (SELECT a.model_id AS model_a, b.model_id AS model_b, COUNT(*) AS tickets
          FROM p a JOIN p b ON a.ticket_id = b.ticket_id AND a.model_id < b.model_id GROUP BY 1, 2)
SELECT model_a, model_b, tickets, ca.n AS tickets_a, cb.n AS tickets_b,
       CAST(tickets AS DOUBLE) * (SELECT COUNT(DISTINCT ticket_id) FROM p) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN c ca ON ca.model_id = model_a JOIN c cb ON cb.model_id = model_b
