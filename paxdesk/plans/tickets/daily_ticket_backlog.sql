WITH periods AS ${ticket_status_history},
calendar AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM periods
)
SELECT coalesce(airline, 'Unknown') AS airline, backlog_date,
    count(*) FILTER (created_at::DATE = backlog_date) AS n_created,
    count(*) FILTER (p.status IN ('Open', 'In Progress')) AS backlog,
    count(*) FILTER (p.status IN ('Open', 'In Progress') AND priority = 'URGENT') AS urgent_backlog
FROM support_tickets AS t
CROSS JOIN calendar
LEFT JOIN periods AS p
    ON p.ticket_id = t.ticket_id AND valid_from::DATE <= backlog_date
    AND backlog_date < coalesce(valid_to::DATE, 'infinity')
GROUP BY ALL
