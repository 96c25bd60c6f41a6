WITH made AS (
    SELECT DISTINCT request_id,
        'TKT-' || strftime(received_at, '%Y%m%d') || '-B' || lpad(hex(request_id), 16, '0') AS ticket_id,
        coalesce(nullif(airline, ''), 'Unknown') AS airline, department,
        coalesce(upper(nullif(priority, '')), 'MEDIUM') AS priority, 'Open' AS status,
        coalesce(lower(nullif(sentiment, '')), 'negative') AS sentiment, issue_description, original_review,
        received_at AS created_at, received_at AS updated_at, NULL::VARCHAR AS resolution_notes
    FROM manual_ticket_requests
    WHERE original_review IS NOT NULL AND issue_description IS NOT NULL AND department IS NOT NULL
)
SELECT * FROM made ANTI JOIN support_tickets USING (ticket_id)
