WITH urgent AS (
    SELECT airline, submitted_at, count(*) AS n_issues,
        submitted_at > lag(submitted_at) OVER (PARTITION BY airline ORDER BY submitted_at) + INTERVAL 6 HOUR AS opens
    FROM ${request_issues}
    WHERE priority = 'URGENT'
    GROUP BY request_id, airline, submitted_at
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY airline ORDER BY submitted_at) AS burst FROM urgent)
SELECT airline, min(submitted_at) AS first_at, max(submitted_at) AS last_at, count(*) AS n_requests,
    sum(n_issues)::BIGINT AS n_urgent_issues
FROM numbered
GROUP BY airline, burst
