-- The rows of the enclosing query's table "raw" that pass cleaning, with their file_id.
SELECT file_id, tweet_id, coalesce(airline, 'Unknown') AS airline_clean, clean_text, text, airline_sentiment, label,
    airline_sentiment_confidence, coalesce(negativereason, 'Not Specified / Non-Negative') AS negativereason_clean,
    length(clean_text)::INT AS char_count, len(string_split(clean_text, ' '))::INT AS word_count, tweet_created
FROM ${assessed_reviews}
WHERE label IS NOT NULL AND length(clean_text) > 2
