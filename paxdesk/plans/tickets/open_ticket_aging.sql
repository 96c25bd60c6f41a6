WITH aged AS (
    SELECT *, date_diff('microsecond', created_at, max(updated_at) OVER ()) / 3.6e9 AS age FROM support_tickets
)
SELECT coalesce(airline, 'Unknown') AS airline, coalesce(priority, '(none)') AS priority, count(*) AS n_open,
    count(*) FILTER (age < 24) AS under_1_day, count(*) FILTER (age >= 24 AND age < 168) AS under_7_days,
    count(*) FILTER (age >= 168 AND age < 720) AS under_30_days, count(*) FILTER (age >= 720) AS older,
    first(ticket_id ORDER BY created_at, ticket_id) AS oldest_ticket_id, max(age) AS oldest_age_hours
FROM aged
WHERE status IN ('Open', 'In Progress')
GROUP BY ALL
