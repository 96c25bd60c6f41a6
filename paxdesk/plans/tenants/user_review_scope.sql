SELECT username, role = 'super_admin' OR airline = 'All' AS is_global, count(airline_clean) AS n_reviews,
    count(*) FILTER (airline_sentiment = 'negative') AS n_negative,
    count(*) FILTER (airline_sentiment = 'positive') AS n_positive,
    count(DISTINCT airline_clean) AS n_airlines, max(tweet_created) AS latest_review
FROM portal_users
LEFT JOIN ${clean_reviews} ON role = 'super_admin' OR airline = 'All' OR lower(airline) = lower(airline_clean)
GROUP BY ALL
