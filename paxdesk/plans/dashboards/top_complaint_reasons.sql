SELECT scope, (row_number() OVER ranking)::INT AS reason_rank, negativereason_clean AS reason, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share_pct,
    100 * sum(count(*)) OVER ranking / sum(count(*)) OVER (PARTITION BY scope) AS cumulative_pct
FROM ${scoped_reviews}
WHERE airline_sentiment = 'negative'
GROUP BY scope, negativereason_clean
WINDOW ranking AS (PARTITION BY scope ORDER BY count(*) DESC, negativereason_clean)
QUALIFY reason_rank <= 8
