SELECT request_id, clause_idx, airline, issue_description, sentiment, sentiment_confidence, department,
    department_confidence, priority, is_actionable, received_at
FROM ${request_issues}
