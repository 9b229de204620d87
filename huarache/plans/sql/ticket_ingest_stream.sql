-- The sales table: one row per distinct ticket.
SELECT DISTINCT * FROM tickets ORDER BY ticket_id
