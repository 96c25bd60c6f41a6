SELECT tweet_id, term, term_count, (1 + ln(term_count)) * idf AS weight,
    coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY review_no)), 0), 0) AS unit_weight
FROM ${review_terms} JOIN ${tfidf_vocabulary} USING (term)
