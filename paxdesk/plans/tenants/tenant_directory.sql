WITH named AS (
    SELECT airline_clean AS spelling, 'review' AS kind FROM ${clean_reviews}
    UNION ALL SELECT coalesce(airline, 'Unknown'), 'ticket' FROM support_tickets
    UNION ALL SELECT airline, 'account' FROM portal_users WHERE airline <> 'All'
)
SELECT lower(spelling) AS tenant, list_sort(list(DISTINCT spelling)) AS spellings,
    count(*) FILTER (kind = 'review') AS n_reviews, count(*) FILTER (kind = 'ticket') AS n_tickets,
    count(*) FILTER (kind = 'account') AS n_accounts
FROM named
GROUP BY ALL
