SELECT run_name, actual AS label,
    count(*) FILTER (judged.label = actual AND prediction = 0) AS predicted_negative,
    count(*) FILTER (judged.label = actual AND prediction = 1) AS predicted_neutral,
    count(*) FILTER (judged.label = actual AND prediction = 2) AS predicted_positive,
    count(*) FILTER (judged.label = actual) AS support
FROM ${judged_predictions} AS judged, (VALUES (0), (1), (2)) AS classes(actual)
GROUP BY run_name, actual
