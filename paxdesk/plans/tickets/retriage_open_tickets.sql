WITH texts AS (
    SELECT ticket_id, airline, department AS old_department, priority AS old_priority, issue_description AS judged
    FROM support_tickets
    WHERE status IN ('Open', 'In Progress')
),
assessed AS ${assessed_texts}
SELECT ticket_id, airline, old_department, department AS new_department, old_priority, priority AS new_priority
FROM ${graded_texts}
WHERE old_department <> department OR old_priority IS DISTINCT FROM priority
