WITH resolved AS (
    SELECT ticket_id, greatest(0, min(date_diff('microsecond', created_at, valid_from))) / 3.6e9 AS taken
    FROM ${ticket_status_history} AS p JOIN support_tickets USING (ticket_id)
    WHERE p.status IN ('Resolved', 'Closed')
    GROUP BY ticket_id
)
SELECT department, coalesce(priority, '(none)') AS priority, count(*) AS n_tickets, count(taken) AS n_resolved,
    avg(taken) AS mean_hours, quantile_cont(taken, 0.5) AS median_hours, quantile_cont(taken, 0.9) AS p90_hours
FROM support_tickets LEFT JOIN resolved USING (ticket_id)
GROUP BY ALL
