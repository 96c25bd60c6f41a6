"""Baseline sentiment classifiers: logistic regression and naive Bayes on ``Vocabulary`` feature vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import LABELS
from paxdesk.functions.arrays import literal_array, softmax
from paxdesk.models.large_regression import fit_weights
from paxdesk.models.term_model import INTERCEPT_TERM
from paxdesk.models.training import (
    held_for_fitting,
    with_label_metadata,
    with_prediction,
)
from paxdesk.models.vocabulary import Vocabulary, dot_product, matrix_literal
from paxdesk.sources.schemas import MODEL_TERMS
from paxdesk.sources.tables import local_table

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-6

# Above this many examples, a solver that converges faster than MLlib's is worth its setup cost. Both reach the same
# minimum.
MANY_EXAMPLES = 200_000


@dataclass(frozen=True)
class LinearClassifier:
    """A linear classifier with softmax class probabilities. ``coefficients`` has one row per class."""

    vocabulary: Vocabulary
    coefficients: np.ndarray
    intercepts: np.ndarray

    def predict(self, vectorized: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction`` and the class probabilities."""
        scores = F.zip_with(
            matrix_literal(self.coefficients),
            literal_array(self.intercepts.tolist(), "double"),
            lambda coefficients, intercept: intercept + dot_product(coefficients),
        )
        scored = vectorized.withColumn("_scores", scores).drop("features")
        return with_prediction(scored, softmax(F.col("_scores"))).drop("_scores")

    def as_term_table(self, spark: SparkSession) -> DataFrame:
        """Export the model as a term table for deployment with ``TermModel``."""
        rows = [
            (term, idf, *coefficients)
            for term, idf, coefficients in zip(
                self.vocabulary.terms, self.vocabulary.idf, self.coefficients.T.tolist()
            )
        ]
        return local_table(
            spark,
            [(INTERCEPT_TERM, 1.0, *self.intercepts.tolist()), *rows],
            MODEL_TERMS,
        )


def fit_logistic(
    train: DataFrame, vocabulary: Vocabulary, max_iterations: int = MAX_ITERATIONS
) -> LinearClassifier:
    """Fit logistic regression by minimising the summed log loss plus half the squared L2 norm of the term weights."""
    class_counts = dict(train.groupBy("label").count().collect())
    if unknown_labels := class_counts.keys() - set(LABELS):
        raise ValueError(f"These labels name no sentiment: {unknown_labels}")
    n_examples = sum(class_counts.values())
    weights = np.zeros((len(LABELS), vocabulary.width + 1))
    if 0 < n_examples <= MANY_EXAMPLES:
        return _fit_with_mllib(train, vocabulary, max_iterations)
    if n_examples:
        labels = [label for label in LABELS if label in class_counts]
        weights[:, -1] = -np.inf
        weights[labels] = fit_weights(
            train, n_examples, labels, vocabulary.width, max_iterations
        )
    return LinearClassifier(
        vocabulary, weights[:, :-1], _clip_intercepts(weights[:, -1])
    )


def _fit_with_mllib(
    train: DataFrame, vocabulary: Vocabulary, max_iterations: int
) -> LinearClassifier:
    with held_for_fitting(train.select("label", "features")) as (examples, n_examples):
        # MLlib adds the penalty to the mean loss, so divide by the example count to match the summed-loss objective.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / n_examples,
            standardization=False,
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        model = estimator.fit(with_label_metadata(examples, len(LABELS)))
    return LinearClassifier(
        vocabulary,
        model.coefficientMatrix.toArray(),
        _clip_intercepts(model.interceptVector.toArray()),
    )


def fit_naive_bayes(train: DataFrame, vocabulary: Vocabulary) -> LinearClassifier:
    """Fit multinomial naive Bayes in one aggregation, with Laplace smoothing of the terms but not the priors."""
    class_counts, feature_sums = vocabulary.summed_features(train, "label", len(LABELS))
    term_probs = (feature_sums + 1) / (
        feature_sums.sum(axis=1, keepdims=True) + vocabulary.width
    )
    with np.errstate(divide="ignore"):
        return LinearClassifier(
            vocabulary,
            np.log(term_probs),
            _clip_intercepts(np.log(class_counts / max(1, class_counts.sum()))),
        )


def _clip_intercepts(intercepts: np.ndarray) -> np.ndarray:
    """Clip infinite intercepts to large finite values. They occur when a class is empty or the only one present."""
    return np.clip(intercepts, -1e6, 1e6)
