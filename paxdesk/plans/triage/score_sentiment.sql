WITH texts AS (SELECT request_id, text AS judged FROM ${valid_requests})
SELECT request_id, positive_hits, negative_hits, sentiment, sentiment_confidence AS confidence,
    p_negative, p_neutral, p_positive
FROM ${assessed_texts}
