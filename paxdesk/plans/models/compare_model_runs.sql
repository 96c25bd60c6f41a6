WITH metrics AS (
    SELECT run_name, 'accuracy' AS metric, count(*) AS n, avg((label = prediction)::INT) AS metric_value
    FROM ${judged_predictions}
    GROUP BY run_name
    UNION ALL
    SELECT run_name, unnest(['weighted_precision', 'weighted_recall', 'weighted_f1']), support,
        unnest([precision_score, recall_score, f1_score])
    FROM ${model_class_report}
    WHERE class_name = 'weighted avg'
)
SELECT *, max(metric_value) OVER (PARTITION BY metric) AS best_value FROM metrics
