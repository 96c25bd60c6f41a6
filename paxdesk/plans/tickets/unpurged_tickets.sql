-- The rows of the enclosing query's table "tickets" that no purge covers.
SELECT *
FROM tickets AS t
WHERE NOT EXISTS (
    FROM purge_requests AS p
    WHERE t.created_at <= p.issued_at AND (coalesce(p.airline, '') IN ('', 'All') OR p.airline = t.airline)
)
