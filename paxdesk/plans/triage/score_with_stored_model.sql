WITH texts AS (SELECT request_id, text AS judged FROM ${valid_requests})
SELECT request_id, known_terms, sentiment, sentiment_confidence AS confidence, p_negative, p_neutral, p_positive
FROM texts JOIN ${model_verdicts} USING (judged)
