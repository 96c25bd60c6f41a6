WITH texts AS (SELECT negativereason_clean, text AS judged FROM ${clean_reviews} WHERE label = 0)
SELECT negativereason_clean, department, count(*) AS n, count(*) FILTER (best_hits = 0) AS n_unmatched,
    count(*) / sum(count(*)) OVER (PARTITION BY negativereason_clean) AS share_of_reason
FROM ${assessed_texts}
GROUP BY negativereason_clean, department
