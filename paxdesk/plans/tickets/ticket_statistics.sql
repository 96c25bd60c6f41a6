WITH scoped AS ${scoped_tickets},
entries AS (
    SELECT is_total, airline, unnest(['total', 'status', 'priority', 'department']) AS dimension,
        unnest(['tickets', coalesce(status, '(none)'), coalesce(priority, '(none)'), department]) AS item, 1 AS n
    FROM scoped
    WHERE ticket_id IS NOT NULL
    UNION ALL SELECT is_total, airline, 'total', 'tickets', 0 FROM scoped
    UNION ALL SELECT is_total, airline, 'status', unnest(['Open', 'In Progress', 'Resolved', 'Closed']), 0 FROM scoped
    UNION ALL SELECT is_total, airline, 'priority', unnest(['URGENT', 'HIGH', 'MEDIUM', 'LOW']), 0 FROM scoped
)
SELECT is_total, airline, dimension, item, sum(n)::BIGINT AS n FROM entries GROUP BY ALL
