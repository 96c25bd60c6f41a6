WITH reviews AS MATERIALIZED (SELECT row_number() OVER () AS review_no, airline_clean, text FROM ${clean_reviews}),
texts AS (SELECT *, issue_description AS judged FROM ${review_clauses}),
assessed AS ${assessed_texts}
SELECT airline_clean, department, count(DISTINCT review_no) AS n_reviews, count(*) AS n_clauses,
    count(*) FILTER (sentiment = 'negative') AS n_negative, count(*) FILTER (sentiment = 'positive') AS n_positive,
    count(*) FILTER (priority = 'URGENT') AS n_urgent, count(*) FILTER (priority = 'HIGH') AS n_high,
    count(*) FILTER (priority = 'MEDIUM') AS n_medium, 100 * (n_positive - n_negative) / n_clauses AS nss
FROM ${graded_texts}
GROUP BY airline_clean, department
