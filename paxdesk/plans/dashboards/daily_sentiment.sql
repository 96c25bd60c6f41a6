SELECT lower(airline_clean) AS tenant, tweet_created::DATE AS review_date, count(*) AS n_reviews,
    count(*) FILTER (airline_sentiment = 'negative') AS n_negative,
    count(*) FILTER (airline_sentiment = 'positive') AS n_positive
FROM ${clean_reviews}
WHERE tweet_created IS NOT NULL
GROUP BY ALL
