SELECT scope, keyword,
    row_number() OVER (
        PARTITION BY scope, keyword
        ORDER BY tweet_id, airline_clean, clean_text, airline_sentiment, negativereason_clean
    )::INT AS match_no,
    tweet_id, airline_clean, clean_text, airline_sentiment, negativereason_clean
FROM ${scoped_reviews}
JOIN unnest(['luggage', 'delayed', 'refund', 'gate', 'staff', 'Lost|Missing']) AS keywords(keyword)
    ON regexp_matches(clean_text, lower(keyword))
QUALIFY match_no <= 150
