"""Tests for the solver that fits the baseline logistic regression on large training sets."""

import numpy as np
import pytest

from paxdesk.models import baseline
from paxdesk.models.vocabulary import Vocabulary
from paxdesk.sources.tables import local_table
from tests.made_up_reviews import generate_reviews


def test_solver_converges_within_twenty_iterations_on_large_dataset(spark):
    reviews_df = generate_reviews(spark, 210_000, 300)
    vocabulary = Vocabulary.fit(reviews_df)
    model = baseline.fit_logistic(
        vocabulary.vectorize(reviews_df), vocabulary, max_iterations=20
    )

    grouped_rows = vocabulary.vectorize(
        reviews_df.groupBy("clean_text", "label").count()
    ).collect()
    features = np.array([row.features.toArray() for row in grouped_rows])
    exp_logits = np.exp(features @ model.coefficients.T + model.intercepts)
    residuals = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True)
        - np.eye(3)[[row.label for row in grouped_rows]]
    )
    residuals *= np.array([[row["count"]] for row in grouped_rows])
    assert np.abs(residuals.T @ features + model.coefficients).max() < 0.2
    assert np.abs(residuals.sum(axis=0)).max() < 2


@pytest.mark.parametrize("labels", [[1], [0, 2, 0], [0, 1, 2, 2]])
def test_solvers_agree_with_missing_classes_or_empty_text(spark, monkeypatch, labels):
    rows = [(label, f"word{label} again") for label in labels] + [(labels[0], "? !")]
    train_df = local_table(spark, rows, "label int, clean_text string")
    vocabulary = Vocabulary.fit(train_df)
    vectorized_df = vocabulary.vectorize(train_df)
    expected = sorted(
        baseline.fit_logistic(vectorized_df, vocabulary)
        .predict(vectorized_df)
        .collect()
    )
    monkeypatch.setattr(baseline, "MANY_EXAMPLES", 0)
    actual = sorted(
        baseline.fit_logistic(vectorized_df, vocabulary)
        .predict(vectorized_df)
        .collect()
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict(), abs=1e-4) for row in expected
    ]
