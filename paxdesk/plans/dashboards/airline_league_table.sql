WITH rates AS (
    SELECT is_total, airline, count(*) AS n_reviews,
        100 * count(*) FILTER (airline_sentiment = 'negative') / count(*) AS negative_pct,
        100 * count(*) FILTER (airline_sentiment = 'neutral') / count(*) AS neutral_pct,
        100 * count(*) FILTER (airline_sentiment = 'positive') / count(*) AS positive_pct,
        sum(CASE airline_sentiment WHEN 'positive' THEN 100 WHEN 'negative' THEN -100 ELSE 0 END) / count(*) AS nss
    FROM ${scoped_reviews}
    GROUP BY is_total, airline
)
SELECT *, nss > 10 AS meets_target,
    if(is_total, NULL, rank() OVER (PARTITION BY is_total ORDER BY nss DESC))::INT AS nss_rank
FROM rates
