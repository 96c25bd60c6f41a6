WITH tickets AS (
    SELECT 'stored' AS origin, * FROM ${commanded_tickets}
    UNION ALL BY NAME SELECT 'review' AS origin, * FROM ${dispatch_tickets}
    UNION ALL BY NAME SELECT 'manual' AS origin, * FROM ${manual_ticket_intake}
)
SELECT origin, coalesce(airline, 'Unknown') AS airline, department, coalesce(status, '(none)') AS status,
    coalesce(priority, '(none)') AS priority, count(*) AS n_tickets, min(created_at) AS oldest_created_at,
    max(updated_at) AS latest_updated_at
FROM ${unpurged_tickets}
GROUP BY ALL
