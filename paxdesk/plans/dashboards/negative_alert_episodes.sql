WITH alerts AS (
    SELECT *, lag(review_date) OVER (PARTITION BY tenant ORDER BY review_date) IS DISTINCT FROM review_date - 1 AS opens
    FROM ${daily_sentiment}
    WHERE 2 * n_negative > n_reviews
),
episodes AS (
    SELECT *, max(review_date) FILTER (opens) OVER (PARTITION BY tenant ORDER BY review_date) AS first_date FROM alerts
)
SELECT tenant, first_date, max(review_date) AS last_date, count(*)::INT AS n_days, sum(n_reviews)::BIGINT AS n_reviews,
    sum(n_negative)::BIGINT AS n_negative, 100 * sum(n_negative) / sum(n_reviews) AS negative_pct
FROM episodes
GROUP BY tenant, first_date
