WITH reasons AS (
    SELECT lower(airline_clean) AS tenant, tweet_created::DATE AS spike_date, negativereason_clean, count(*) AS n
    FROM ${clean_reviews}
    WHERE tweet_created IS NOT NULL AND airline_sentiment = 'negative'
    GROUP BY ALL
),
daily AS (
    SELECT tenant, spike_date, sum(n)::BIGINT AS n_complaints,
        first(negativereason_clean ORDER BY n DESC, negativereason_clean) AS top_reason, max(n) AS top_reason_count,
        (
            SELECT coalesce(sum(w.n), 0) FROM reasons AS w
            WHERE w.tenant = d.tenant AND d.spike_date - w.spike_date BETWEEN 1 AND 7
        ) AS week_before
    FROM reasons AS d
    GROUP BY tenant, spike_date
)
SELECT tenant, spike_date, n_complaints, week_before / 7 AS baseline, top_reason, top_reason_count
FROM daily
WHERE n_complaints >= 3 AND 7 * n_complaints > 3 * week_before AND spike_date >= (SELECT min(spike_date) + 7 FROM daily)
