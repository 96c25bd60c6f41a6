WITH held AS (
    SELECT label, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'))) AS word FROM ${clean_reviews}
)
SELECT word, polarity, count(label) AS n_reviews, count(*) FILTER (label = 0) AS n_negative,
    count(*) FILTER (label = 1) AS n_neutral, count(*) FILTER (label = 2) AS n_positive,
    avg((label = if(polarity = 'positive', 2, 0))::INT) AS agreement
FROM ${sentiment_words} LEFT JOIN held USING (word)
GROUP BY word, polarity
