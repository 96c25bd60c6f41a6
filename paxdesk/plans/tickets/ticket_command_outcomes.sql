SELECT command_id, ticket_id, command_type,
    CASE
        WHEN command_type NOT IN ('update', 'delete') THEN 'bad_command'
        WHEN command_type = 'update' AND coalesce(status, '') NOT IN ('Open', 'In Progress', 'Resolved', 'Closed')
            THEN 'bad_status'
        WHEN ticket_id NOT IN (SELECT ticket_id FROM support_tickets) THEN 'unknown_ticket'
        WHEN bool_or(command_type = 'delete') OVER earlier THEN 'already_deleted'
        ELSE command_type || 'd'
    END AS outcome
FROM (SELECT DISTINCT * FROM ticket_commands)
WINDOW earlier AS (
    PARTITION BY ticket_id ORDER BY issued_at, command_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
