WITH issues AS ${request_issues}
SELECT request_id, airline, sentiment AS overall_sentiment, confidence AS overall_confidence,
    p_negative, p_neutral, p_positive, total_issues, target_departments, nested.issues
FROM ${nested_issues} AS nested JOIN ${score_sentiment} USING (request_id)
