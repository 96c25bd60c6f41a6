WITH words AS (
    SELECT airline, unnest(list_distinct(regexp_extract_all(lower(issue_description), '\p{L}{3,}'))) AS word
    FROM ${request_issues}
    WHERE is_actionable AND best_hits = 0
)
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank, count(*) AS n_clauses,
    count(DISTINCT airline) AS n_airlines
FROM words
WHERE word NOT IN (SELECT lower(word) FROM stop_words UNION SELECT word FROM ${sentiment_words})
GROUP BY word
QUALIFY word_rank <= 100
