SELECT is_total, airline, airline_sentiment, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY is_total, airline) AS share_pct
FROM ${scoped_reviews}
GROUP BY is_total, airline, airline_sentiment
