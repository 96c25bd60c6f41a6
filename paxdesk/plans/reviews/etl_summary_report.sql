WITH cleaned AS ${clean_reviews},
lines AS (
    SELECT 'rows' AS section, 'raw' AS item, NULL::INT AS label, count(*) AS n FROM raw_reviews
    UNION ALL SELECT 'rows', 'cleaned', NULL, count(*) FROM cleaned
    UNION ALL SELECT 'sentiment', airline_sentiment, label, count(*) FROM cleaned GROUP BY airline_sentiment, label
    UNION ALL SELECT 'airline', airline_clean, NULL, count(*) FROM cleaned GROUP BY airline_clean
    UNION ALL (
        SELECT 'complaint', negativereason_clean, NULL, count(*)
        FROM cleaned
        WHERE airline_sentiment = 'negative'
        GROUP BY negativereason_clean
        ORDER BY count(*) DESC, negativereason_clean
        LIMIT 5
    )
)
SELECT *, 100 * n / (SELECT nullif(count(*), 0) FROM raw_reviews) AS pct_of_raw FROM lines
