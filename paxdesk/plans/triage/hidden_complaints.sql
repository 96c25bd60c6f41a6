SELECT request_id, airline, whole.sentiment AS overall_sentiment,
    count(*) FILTER (issue.sentiment = 'negative') OVER request::INT AS n_negative,
    count(*) FILTER (issue.sentiment = 'positive') OVER request::INT AS n_positive,
    priority, department, issue_description
FROM ${request_issues} AS issue JOIN ${score_sentiment} AS whole USING (request_id)
WHERE whole.sentiment <> 'negative'
WINDOW request AS (PARTITION BY request_id)
QUALIFY is_actionable AND 1 = row_number() OVER (
    request ORDER BY list_position(['URGENT', 'HIGH', 'MEDIUM', 'LOW'], priority), clause_idx
)
