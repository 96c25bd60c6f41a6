-- The stored tickets after all updates and deletes.
SELECT t.* REPLACE (u.status AS status, u.updated_at AS updated_at, u.resolution_notes AS resolution_notes)
FROM ${delete_tickets} AS t JOIN ${apply_ticket_updates} AS u USING (ticket_id)
