WITH issues AS ${model_issues},
texts AS (SELECT request_id, text AS judged FROM ${valid_requests})
SELECT request_id, airline, sentiment AS overall_sentiment, sentiment_confidence AS overall_confidence,
    p_negative, p_neutral, p_positive, total_issues, target_departments, nested.issues
FROM ${nested_issues} AS nested JOIN ${model_assessed_texts} USING (request_id)
