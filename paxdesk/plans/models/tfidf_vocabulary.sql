SELECT term, row_number() OVER (ORDER BY sum(term_count) DESC, term)::INT AS term_rank,
    sum(term_count)::BIGINT AS total_count, count(*) AS doc_count,
    ln((SELECT count(*) FROM ${clean_reviews}) / count(*)) AS idf
FROM ${review_terms}
GROUP BY term
QUALIFY term_rank <= 5000
