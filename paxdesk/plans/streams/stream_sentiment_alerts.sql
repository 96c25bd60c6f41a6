SELECT lower(airline_clean) AS tenant, time_bucket(INTERVAL 6 HOUR, tweet_created) - to_hours(back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_reviews,
    count(*) FILTER (airline_sentiment = 'negative') AS n_negative, 100 * n_negative / n_reviews AS negative_pct
FROM ${clean_reviews}, (VALUES (0), (6), (12), (18)) AS offsets(back)
WHERE tweet_created IS NOT NULL
GROUP BY tenant, window_start
HAVING 2 * n_negative > n_reviews
