SELECT ticket_id,
    coalesce(last(u.status ORDER BY issued_at, command_id), t.status) AS status,
    coalesce(max(issued_at), t.updated_at) AS updated_at,
    coalesce(any_value(u.resolution_notes ORDER BY issued_at DESC, command_id DESC), t.resolution_notes)
        AS resolution_notes,
    count(command_id) AS n_updates
FROM support_tickets AS t LEFT JOIN ${valid_updates} AS u USING (ticket_id)
GROUP BY ticket_id, t.status, t.updated_at, t.resolution_notes
