WITH texts AS (SELECT ticket_id, issue_description AS judged FROM support_tickets)
SELECT ticket_id, department, 1.5::DOUBLE * best_hits AS score, department_confidence AS confidence
FROM ${assessed_texts}
