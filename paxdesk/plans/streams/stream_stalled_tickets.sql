WITH actions AS (
    SELECT *, lead(issued_at) OVER turns AS next_action_at, bool_or(command_type = 'delete') OVER turns AS is_deleted
    FROM (SELECT * FROM ${valid_updates} UNION SELECT * FROM ticket_commands WHERE command_type = 'delete')
    WINDOW turns AS (PARTITION BY ticket_id ORDER BY issued_at, command_id)
)
SELECT command_id, ticket_id, airline, priority, issued_at, issued_at + INTERVAL 72 HOUR AS deadline, next_action_at
FROM actions JOIN support_tickets USING (ticket_id)
WHERE actions.status = 'In Progress' AND NOT is_deleted
    AND coalesce(next_action_at, (SELECT max(issued_at) FROM ticket_commands)) > deadline
