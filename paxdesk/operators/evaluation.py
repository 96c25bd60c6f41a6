"""Evaluation metrics for three-class predictions. All scores derive from one small confusion matrix per run."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.domain import (
    LABELS,
    NEGATIVE_LABEL,
    POSITIVE_LABEL,
    SENTIMENTS,
    UNKNOWN_AIRLINE,
)
from paxdesk.functions.arrays import literal_array
from paxdesk.functions.cleaning import fill_null, sentiment_name
from paxdesk.functions.rates import net_sentiment
from paxdesk.operators.sampling import TEST, TRAIN

PREDICTED_COLUMNS = tuple(f"predicted_{name}" for name in SENTIMENTS)
CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"

# Each headline metric is a support-weighted class score; accuracy equals weighted recall.
HEADLINE_METRICS = {
    "accuracy": "recall_score",
    "weighted_precision": "precision_score",
    "weighted_recall": "recall_score",
    "weighted_f1": "f1_score",
}


def valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the rows whose label and prediction are both valid classes, deduplicated by run and example."""
    valid = predictions.filter(
        F.col("label").isin(*LABELS) & F.col("prediction").isin(*LABELS)
    )
    return valid.dropDuplicates(["run_name", "example_id"])


def confusion_matrix(predictions: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return three rows per run, one per true ``label``, with a count per predicted class and the total ``support``."""
    n_actual = F.when(F.col("actual") == F.col("label"), F.col("count")).otherwise(0)
    per_class = [
        F.sum(F.when(F.col("prediction") == label, n_actual).otherwise(0))
        for label in LABELS
    ]
    return (
        predictions.groupBy(*run_keys, F.col("label").alias("actual"), "prediction")
        .count()
        .withColumn("label", F.explode(literal_array(LABELS, "int")))
        .groupBy(*run_keys, "label")
        .agg(
            *[expr.alias(name) for name, expr in zip(PREDICTED_COLUMNS, per_class)],
            F.sum(n_actual).alias("support"),
        )
    )


def class_report(confusion: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per class, plus their macro and support-weighted averages."""
    row_names = F.array(
        sentiment_name(F.col("label")), F.lit(MACRO_AVERAGE), F.lit(WEIGHTED_AVERAGE)
    )
    weight = F.when(
        F.col("class_name") == WEIGHTED_AVERAGE, F.col("support")
    ).otherwise(1)
    return (
        _class_scores(confusion, run_keys)
        .withColumn("class_name", F.explode(row_names))
        .groupBy(*run_keys, "class_name")
        .agg(
            *[_weighted_mean(score, weight).alias(score) for score in CLASS_SCORES],
            F.sum("support").alias("support"),
        )
    )


def headline_metrics(confusion: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return one row per run with its example count ``n`` and the ``HEADLINE_METRICS``."""
    metrics = [
        _weighted_mean(score, F.col("support")).alias(name)
        for name, score in HEADLINE_METRICS.items()
    ]
    return (
        _class_scores(confusion, run_keys)
        .groupBy(*run_keys)
        .agg(F.sum("support").alias("n"), *metrics)
    )


def collect_headline_metrics(predictions: DataFrame) -> dict:
    """Collect ``n`` and the headline metrics for one run. The metrics are None if there are no predictions."""
    metrics = evaluate_split(predictions.withColumn("split", F.lit(TEST)))
    return {
        "n": metrics["test_size"],
        **{name: metrics[name] for name in HEADLINE_METRICS},
    }


def evaluate_split(predictions: DataFrame) -> dict:
    """Return the train and test sizes, plus the metrics, confusion matrix and class report for the test ``split``.

    All results derive from a single aggregation of 18 counts (2 splits x 3 labels x 3 predicted classes).
    """
    counts = Counter(
        {
            row[:3]: row[3]
            for row in predictions.groupBy("split", "label", "prediction")
            .count()
            .collect()
        }
    )
    train, test = (
        np.array([[counts[split, i, j] for j in LABELS] for i in LABELS])
        for split in (TRAIN, TEST)
    )
    report = _class_report_rows(test) if test.any() else {}
    return {
        "train_size": int(train.sum()),
        "test_size": int(test.sum()),
        **{
            name: report[WEIGHTED_AVERAGE][score] if report else None
            for name, score in HEADLINE_METRICS.items()
        },
        "confusion_matrix": test.tolist(),
        "class_report": report,
    }


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Return one row per ``run_name`` and headline metric, with the best value across all runs."""
    return (
        headline_metrics(confusion_matrix(predictions, ["run_name"]), ["run_name"])
        .unpivot(["run_name", "n"], list(HEADLINE_METRICS), "metric", "metric_value")
        .withColumn(
            "best_value", F.max("metric_value").over(Window.partitionBy("metric"))
        )
        .select("run_name", "metric", "n", "metric_value", "best_value")
    )


def calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute mean confidence and accuracy per run and confidence bin."""
    predicted_prob = F.get(
        F.array(*[f"probabilities.{name}" for name in SENTIMENTS]), F.col("prediction")
    )
    confidence = F.col("confidence")
    return (
        predictions.withColumn("confidence", predicted_prob)
        .filter(confidence.between(0, 1))
        .groupBy(
            "run_name",
            F.least(F.floor(confidence * bins), F.lit(bins - 1))
            .cast("int")
            .alias("confidence_bin"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(confidence).alias("mean_confidence"),
            _accuracy().alias("accuracy"),
        )
    )


def metrics_by_tenant(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, missed complaints, and labelled and predicted net sentiment scores per run and tenant."""

    def compute_nss(labels: Column) -> Column:
        return net_sentiment(
            F.count_if(labels == POSITIVE_LABEL),
            F.count_if(labels == NEGATIVE_LABEL),
            F.count("*"),
        )

    label = F.col("label")
    prediction = F.col("prediction")
    return predictions.groupBy(
        "run_name", F.lower(fill_null("airline", UNKNOWN_AIRLINE)).alias("tenant")
    ).agg(
        F.count("*").alias("n"),
        _accuracy().alias("accuracy"),
        F.count_if((label == NEGATIVE_LABEL) & (prediction != NEGATIVE_LABEL)).alias(
            "missed_complaints"
        ),
        compute_nss(label).alias("labelled_nss"),
        compute_nss(prediction).alias("predicted_nss"),
    )


def _class_report_rows(confusion: np.ndarray) -> dict[str, dict]:
    """Compute the ``class_report`` rows for a single NumPy confusion matrix."""
    support = confusion.sum(axis=1)
    predicted = confusion.sum(axis=0)
    scores = (
        confusion.diagonal()
        / np.maximum([predicted, support, (predicted + support) / 2], 0.5)
    ).T
    rows = [
        *zip(SENTIMENTS, scores, support),
        (MACRO_AVERAGE, scores.mean(axis=0), support.sum()),
        (WEIGHTED_AVERAGE, support @ scores / support.sum(), support.sum()),
    ]
    return {
        name: {**dict(zip(CLASS_SCORES, values.tolist())), "support": int(size)}
        for name, values, size in rows
    }


def _class_scores(confusion: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    label = F.col("label")
    true_positives = F.get(F.array(*PREDICTED_COLUMNS), label)
    predicted = F.get(
        F.array(
            *[
                F.sum(name).over(Window.partitionBy(*run_keys))
                for name in PREDICTED_COLUMNS
            ]
        ),
        label,
    )
    denominators = (predicted, F.col("support"), (predicted + F.col("support")) / 2)
    return confusion.withColumns(
        {
            score: F.zeroifnull(F.try_divide(true_positives, total))
            for score, total in zip(CLASS_SCORES, denominators)
        }
    )


def _weighted_mean(score_col: str, weight: Column) -> Column:
    return F.sum(F.col(score_col) * weight) / F.sum(weight)


def _accuracy() -> Column:
    return F.count_if(F.col("prediction") == F.col("label")) / F.count("*")
