-- One row per cleaned review and distinct word or word pair in it.
WITH worded AS (
    SELECT row_number() OVER () AS review_no, tweet_id, regexp_extract_all(clean_text, '[a-z0-9]{2,}') AS w
    FROM ${clean_reviews}
)
SELECT review_no, tweet_id, term, count(*)::INT AS term_count
FROM (SELECT *, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term FROM worded)
GROUP BY ALL
