SELECT request_id, clause_idx, issue_description, decided_by, sentiment, sentiment_confidence, department, priority,
    is_actionable
FROM ${model_issues}
