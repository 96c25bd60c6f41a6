SELECT DISTINCT command_id, ticket_id, command_type, c.username, issued_at, t.airline AS ticket_airline,
    u.airline AS user_airline,
    CASE
        WHEN c.username IS NULL THEN 'no_user'
        WHEN u.username IS NULL THEN 'unknown_user'
        WHEN role <> 'super_admin' AND u.airline <> 'All' AND t.airline IS DISTINCT FROM u.airline THEN 'other_tenant'
    END AS finding
FROM ticket_commands AS c
JOIN support_tickets AS t USING (ticket_id)
LEFT JOIN portal_users AS u ON u.username = c.username
WHERE finding IS NOT NULL
