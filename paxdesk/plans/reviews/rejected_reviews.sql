WITH raw AS (SELECT * FROM raw_reviews)
SELECT tweet_id, airline, airline_sentiment, text,
    CASE
        WHEN text IS NULL THEN 'null_text'
        WHEN airline_sentiment IS NULL THEN 'null_sentiment'
        WHEN replace(text, ' ', '') = '' THEN 'blank_text'
        WHEN length(clean_text) <= 2 THEN 'short_text'
        WHEN label IS NULL THEN 'unknown_sentiment'
    END AS reason
FROM ${assessed_reviews}
WHERE reason IS NOT NULL
