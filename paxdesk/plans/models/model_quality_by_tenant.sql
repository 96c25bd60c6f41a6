SELECT run_name, coalesce(lower(airline), 'unknown') AS tenant, count(*) AS n,
    avg((label = prediction)::INT) AS accuracy, count(*) FILTER (label = 0 AND prediction <> 0) AS missed_complaints,
    100 * avg(label - 1) AS labelled_nss, 100 * avg(prediction - 1) AS predicted_nss
FROM ${judged_predictions}
GROUP BY ALL
