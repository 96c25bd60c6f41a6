SELECT ticket_id, airline, priority, department, status, issue_description,
    strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, coalesce(resolution_notes, '') AS resolution_notes
FROM support_tickets
