SELECT *
FROM support_tickets
WHERE ticket_id NOT IN (SELECT ticket_id FROM ticket_commands WHERE command_type = 'delete')
