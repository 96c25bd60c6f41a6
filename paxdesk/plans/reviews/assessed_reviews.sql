-- The rows of the enclosing query's table "raw" with their cleaned text and label.
SELECT *,
    lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        replace(text, '&amp;', ' and '),
        '&lt;|&gt;', ' ', 'g'),
        'https?://[^\s\v]+|www\.[^\s\v]+', ' ', 'g'),
        '@\w+', ' ', 'g'),
        '[^a-zA-Z0-9\s.,!?''-]', ' ', 'g'),
        '\s+', ' ', 'g'))) AS clean_text,
    CASE lower(airline_sentiment) WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END AS label
FROM raw
