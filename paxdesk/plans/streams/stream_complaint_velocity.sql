SELECT airline, date_trunc('hour', submitted_at) AS hour_start, count(*) FILTER (NOT late) AS n_complaints,
    count(*) FILTER (NOT late AND priority = 'URGENT') AS n_urgent,
    count(DISTINCT request_id) FILTER (NOT late) AS n_requests, count(*) FILTER (late) AS n_late
FROM (SELECT *, received_at > submitted_at + INTERVAL 1 HOUR AS late FROM ${request_issues})
WHERE is_actionable
GROUP BY ALL
