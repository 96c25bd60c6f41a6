SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY created_at DESC, ticket_id)::INT AS row_no,
    ticket_id, t.airline, t.department, t.priority, t.status, issue_description, created_at
FROM queue_filters AS f
JOIN support_tickets AS t
    ON (coalesce(f.department, '') IN ('', 'All') OR f.department = t.department)
    AND (coalesce(f.status, '') IN ('', 'All') OR f.status = t.status)
    AND (coalesce(f.priority, '') IN ('', 'All') OR f.priority = t.priority)
    AND (coalesce(f.airline, '') IN ('', 'All') OR f.airline = t.airline)
WHERE coalesce(row_limit, 100) BETWEEN 1 AND 500
QUALIFY row_no <= coalesce(row_limit, 100)
