WITH entries AS (
    SELECT ticket_id, created_at AS valid_from, 0 AS kind, 0 AS command_id, 'Open' AS status FROM support_tickets
    UNION ALL SELECT ticket_id, updated_at, 1, 0, status FROM support_tickets WHERE status IS NOT NULL
    UNION ALL SELECT ticket_id, issued_at, 2, command_id, status
        FROM ${valid_updates} SEMI JOIN support_tickets USING (ticket_id)
),
changes AS (
    SELECT * FROM entries
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY ticket_id ORDER BY valid_from, kind, command_id)
)
SELECT ticket_id, (row_number() OVER life)::INT AS period_no, status, valid_from, lead(valid_from) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY ticket_id ORDER BY valid_from, kind, command_id)
