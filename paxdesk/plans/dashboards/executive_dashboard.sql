WITH cleaned AS ${clean_reviews},
scopes AS (SELECT DISTINCT false AS is_total, airline_clean AS scope FROM cleaned UNION ALL SELECT true, 'All Airlines')
SELECT is_total, scope, count(airline_clean) AS total_reviews,
    count(*) FILTER (airline_sentiment = 'negative') AS complaints,
    count(*) FILTER (airline_sentiment = 'positive') AS compliments,
    100 * complaints / nullif(total_reviews, 0) AS negative_pct,
    100 * count(*) FILTER (airline_sentiment = 'neutral') / nullif(total_reviews, 0) AS neutral_pct,
    100 * compliments / nullif(total_reviews, 0) AS positive_pct,
    positive_pct - negative_pct AS nss, negative_pct > 50 AS alert,
    (SELECT count(*) FROM support_tickets WHERE is_total OR airline = scope) AS total_tickets,
    (SELECT count(*) FROM support_tickets WHERE (is_total OR airline = scope) AND status IN ('Open', 'In Progress'))
        AS open_tickets
FROM scopes LEFT JOIN cleaned ON is_total OR lower(airline_clean) = lower(scope)
GROUP BY is_total, scope
