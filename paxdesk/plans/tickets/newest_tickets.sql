SELECT *
FROM ${export_tickets}
WHERE ticket_id IN (SELECT ticket_id FROM support_tickets ORDER BY created_at DESC, ticket_id LIMIT 100)
