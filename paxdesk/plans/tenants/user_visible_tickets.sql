SELECT username, ticket_id, t.airline, department, priority, status
FROM portal_users AS u JOIN support_tickets AS t ON u.role = 'super_admin' OR u.airline IN ('All', t.airline)
