WITH removals AS (
    SELECT ticket_id, first(purge_id ORDER BY issued_at, purge_id) AS purge_id
    FROM support_tickets AS t
    JOIN purge_requests AS p
        ON t.created_at <= p.issued_at AND (coalesce(p.airline, '') IN ('', 'All') OR p.airline = t.airline)
    GROUP BY ticket_id
)
SELECT purge_id, airline, count(ticket_id) AS n_removed,
    ((SELECT count(*) FROM support_tickets) - sum(count(ticket_id)) OVER (ORDER BY issued_at, purge_id))::BIGINT
        AS n_remaining
FROM purge_requests LEFT JOIN removals USING (purge_id)
GROUP BY purge_id, airline, issued_at
