SELECT tweet_id, text, clean_text, airline_sentiment
FROM ${clean_reviews}
ORDER BY tweet_id, text, airline_sentiment
LIMIT 3
