SELECT request_id, clause_idx, airline, department, issue_description AS compliment,
    sentiment_confidence AS confidence, received_at,
    bool_or(is_actionable) OVER (PARTITION BY request_id) AS beside_complaint
FROM ${request_issues}
QUALIFY sentiment = 'positive'
