WITH made AS (
    SELECT request_id, clause_idx,
        'TKT-' || strftime(received_at, '%Y%m%d') || '-A' || lpad(hex(request_id), 16, '0') || hex(clause_idx)
            AS ticket_id,
        airline, department, priority, 'Open' AS status, sentiment, issue_description, text AS original_review,
        received_at AS created_at, received_at AS updated_at, NULL::VARCHAR AS resolution_notes
    FROM ${request_issues}
    WHERE is_actionable AND create_tickets
)
SELECT * FROM made ANTI JOIN support_tickets USING (ticket_id)
