WITH texts AS (SELECT label, text AS judged FROM ${clean_reviews}),
scored AS (
    SELECT *, list_position(['negative', 'neutral', 'positive'], sentiment) - 1 AS prediction FROM ${assessed_texts}
)
SELECT label, prediction, count(judged) AS n, count(*) FILTER (positive_hits > 0 AND negative_hits > 0) AS n_mixed,
    count(judged) / nullif(sum(count(judged)) OVER (PARTITION BY label), 0) AS share_of_label
FROM (VALUES (0), (1), (2)) AS labels(label)
CROSS JOIN (VALUES (0), (1), (2)) AS predictions(prediction)
LEFT JOIN scored USING (label, prediction)
GROUP BY label, prediction
