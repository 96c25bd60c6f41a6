WITH daily AS ${daily_sentiment}
SELECT d.*, 100 * (d.n_positive - d.n_negative) / d.n_reviews AS nss, sum(w.n_reviews)::BIGINT AS n_reviews_7d,
    100 * sum(w.n_positive - w.n_negative) / sum(w.n_reviews) AS nss_7d
FROM daily AS d JOIN daily AS w ON d.tenant = w.tenant AND d.review_date - w.review_date BETWEEN 0 AND 6
GROUP BY ALL
