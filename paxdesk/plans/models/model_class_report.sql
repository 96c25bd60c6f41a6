WITH scores AS (
    SELECT run_name, class_name,
        coalesce(avg((label = id)::INT) FILTER (prediction = id), 0) AS p,
        coalesce(avg((prediction = id)::INT) FILTER (label = id), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (label = id) AS n
    FROM ${judged_predictions}, (VALUES (0, 'negative'), (1, 'neutral'), (2, 'positive')) AS classes(id, class_name)
    GROUP BY run_name, class_name
)
SELECT run_name, class_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM scores
UNION ALL
SELECT run_name, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scores GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM scores
GROUP BY run_name
