WITH periods AS ${ticket_status_history}
SELECT department, a.status AS from_status, b.status AS to_status, count(*) AS n_transitions,
    count(DISTINCT a.ticket_id) AS n_tickets,
    avg(date_diff('microsecond', a.valid_from, b.valid_from)) / 3.6e9 AS mean_hours,
    (a.status, b.status) IN (('Open', 'In Progress'), ('In Progress', 'Resolved'), ('Resolved', 'Closed'))
        AS in_lifecycle,
    a.status IN ('Resolved', 'Closed') AND b.status IN ('Open', 'In Progress') AS is_reopening
FROM periods AS a
JOIN periods AS b ON a.ticket_id = b.ticket_id AND a.period_no + 1 = b.period_no
JOIN support_tickets AS t ON t.ticket_id = a.ticket_id
GROUP BY department, a.status, b.status
