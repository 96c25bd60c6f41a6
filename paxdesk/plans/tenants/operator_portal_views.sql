WITH accounts AS (
    SELECT username, airline AS own, role = 'super_admin' OR airline = 'All' AS is_global FROM portal_users
),
seen_reviews AS (SELECT * FROM accounts JOIN ${clean_reviews} ON is_global OR lower(airline_clean) = lower(own)),
seen_tickets AS (SELECT * FROM accounts JOIN ${sync_ticket_store} ON is_global OR airline = own),
review_parts AS (
    SELECT username, count(*) AS n_reviews,
        count_if(airline_sentiment = 'negative')::DOUBLE AS n_negative,
        count_if(airline_sentiment = 'positive')::DOUBLE AS n_positive,
        list(struct_pack(tweet_id, airline_clean, clean_text, airline_sentiment, negativereason_clean)
            ORDER BY tweet_id, airline_clean, clean_text, airline_sentiment, negativereason_clean)[:150] AS ledger
    FROM seen_reviews GROUP BY username
),
reasons AS (
    SELECT username, list(struct_pack(reason, n) ORDER BY n DESC, reason)[:8] AS top_reasons
    FROM (
        SELECT username, negativereason_clean AS reason, count(*) AS n
        FROM seen_reviews WHERE airline_sentiment = 'negative' GROUP BY ALL
    )
    GROUP BY username
),
ticket_parts AS (
    SELECT username, count(*) AS n_tickets,
        count(*) FILTER (status IN ('Open', 'In Progress')) AS n_open,
        count(*) FILTER (status IN ('Resolved', 'Closed')) AS n_resolved,
        count(*) FILTER (priority = 'URGENT') AS n_urgent,
        list(struct_pack(
            ticket_id, airline, priority, department, status, issue_description,
            created_at := strftime(created_at, '%Y-%m-%d %H:%M:%S'), resolution_notes := coalesce(resolution_notes, '')
        ) ORDER BY created_at DESC, ticket_id)[:250] AS queue
    FROM seen_tickets GROUP BY username
)
SELECT username, coalesce(n_reviews, 0) AS total_reviews,
    100 * n_negative / n_reviews AS negative_pct, 100 * n_positive / n_reviews AS positive_pct,
    100 * (n_positive - n_negative) / n_reviews AS nss, 2 * n_negative > n_reviews AS alert,
    coalesce(n_tickets, 0) AS total_tickets, coalesce(n_open, 0) AS open_tickets,
    coalesce(n_resolved, 0) AS resolved_tickets, coalesce(n_urgent, 0) AS urgent_tickets,
    coalesce(top_reasons, []) AS top_reasons, coalesce(ledger, []) AS ledger, coalesce(queue, []) AS queue
FROM accounts LEFT JOIN review_parts USING (username) LEFT JOIN reasons USING (username)
    LEFT JOIN ticket_parts USING (username)
