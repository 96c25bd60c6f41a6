"""Tests for inline and join-based term model scoring."""

import re

import pytest

from paxdesk.models import term_model
from paxdesk.models.term_model import TermModel
from paxdesk.operators import triage
from paxdesk.sources.schemas import MODEL_TERMS
from paxdesk.sources.tables import local_table
from tests.comparing import assert_same_rows, records

# Synthetic test data.
TERMS = [
    ("", 1.0, 0.4, -0.1, -0.3),
    ("gate", 2.0, 1.0, 0.5, -1.5),
    ("the gate", 3.0, -2.0, 0.0, 2.0),
]
TEXTS = [
    "The gate, the GATE; then a gate",
    "nothing known",
    "? ! ?",
    "terrible gate, but the gate",
    "weightless",
]


def run_triage(spark, terms: list[tuple] | None):
    requests_df = local_table(
        spark, list(enumerate(TEXTS)), "request_id bigint, text string"
    )
    scorer = (
        triage.model_fallback_scorer(
            TermModel(local_table(spark, terms, MODEL_TERMS)).score
        )
        if terms
        else None
    )
    return triage.triage_reviews(
        requests_df.selectExpr("*", "'Air' AS airline"), sentiment_scorer=scorer
    )


def test_small_model_adds_no_sort_aggregate_or_shuffle(spark, capsys):
    def get_blocking_operators(terms: list[tuple] | None) -> list[str]:
        run_triage(spark, terms).explain("formatted")
        return re.findall(
            r"^\(\d+\) (Sort|\w+Aggregate|Exchange)\b",
            capsys.readouterr().out,
            re.MULTILINE,
        )

    assert get_blocking_operators(TERMS) == get_blocking_operators(None) != []


@pytest.mark.parametrize(
    "terms", [TERMS, [*TERMS[1:], ("weightless", 0.0, 1.0, 2.0, 3.0)]]
)
def test_join_scoring_matches_inline_scoring(spark, monkeypatch, terms):
    expected = records(run_triage(spark, terms))
    monkeypatch.setattr(term_model, "INLINE_TERMS", 0)
    assert_same_rows(run_triage(spark, terms), expected)
