WITH stated AS (
    SELECT *, [probabilities.negative, probabilities.neutral, probabilities.positive][prediction + 1] AS confidence
    FROM ${judged_predictions}
)
SELECT run_name, least(floor(10 * confidence), 9)::INT AS confidence_bin, count(*) AS n,
    avg(confidence) AS mean_confidence, avg((label = prediction)::INT) AS accuracy
FROM stated
WHERE confidence BETWEEN 0 AND 1
GROUP BY ALL
