SELECT department, sentiment, priority, count(*) AS n_issues, count(DISTINCT request_id) AS n_requests,
    count(*) FILTER (is_actionable AND create_tickets) AS n_tickets,
    avg(department_confidence) AS mean_department_confidence, avg(sentiment_confidence) AS mean_sentiment_confidence
FROM ${request_issues}
GROUP BY ALL
