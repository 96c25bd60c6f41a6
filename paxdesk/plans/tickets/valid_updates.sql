SELECT DISTINCT *
FROM ticket_commands
WHERE command_type = 'update' AND status IN ('Open', 'In Progress', 'Resolved', 'Closed')
