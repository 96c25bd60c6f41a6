WITH texts AS (SELECT ticket_id, department AS stored, issue_description AS judged FROM support_tickets),
assessed AS (SELECT * REPLACE (stored AS department) FROM ${assessed_texts})
SELECT ticket_id, sentiment, sentiment_confidence AS confidence, priority FROM ${graded_texts}
