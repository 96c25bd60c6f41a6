"""Lexicon-based sentiment scoring from positive and negative word counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.domain import (
    LABELS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    PROBABILITY_COLUMNS,
    SENTIMENTS,
)
from paxdesk.functions.cleaning import sentiment_name

PREDICTION_FIELDS = ("sentiment", "sentiment_confidence", *PROBABILITY_COLUMNS)

# Confidence when all matched words have the same polarity, and the probabilities of the other two classes.
BASE_CONFIDENCE = 0.75
CONFIDENCE_PER_WORD = 0.1
MAX_CONFIDENCE = 0.98
OTHER_CLASS_PROBABILITIES = {NEGATIVE: 0.05, NEUTRAL: 0.10, POSITIVE: 0.05}

# Confidence and probabilities for text with mixed polarity or no sentiment words.
FALLBACK_CONFIDENCE = 0.70
FALLBACK_PROBABILITIES = {NEGATIVE: 0.20, NEUTRAL: 0.65, POSITIVE: 0.15}


def sentiment_from_hits(positive_hits: Column, negative_hits: Column) -> Column:
    """Return positive or negative if only words of that polarity matched, otherwise neutral."""
    return (
        F.when((negative_hits > 0) & (positive_hits == 0), NEGATIVE)
        .when((positive_hits > 0) & (negative_hits == 0), POSITIVE)
        .otherwise(NEUTRAL)
    )


def sentiment_confidence(sentiment: Column, hits: Column) -> Column:
    """Compute the sentiment confidence from ``hits``, the number of distinct matched words."""
    confidence = F.least(
        F.lit(MAX_CONFIDENCE), BASE_CONFIDENCE + CONFIDENCE_PER_WORD * hits
    )
    return F.when(sentiment == NEUTRAL, FALLBACK_CONFIDENCE).otherwise(confidence)


def class_probabilities(sentiment: Column, confidence: Column) -> dict[str, Column]:
    """Return ``p_negative``, ``p_neutral`` and ``p_positive``. The values are heuristic and may not sum to 1."""
    is_neutral = sentiment == NEUTRAL
    return {
        f"p_{name}": F.when(is_neutral, FALLBACK_PROBABILITIES[name])
        .when(sentiment == name, confidence)
        .otherwise(OTHER_CLASS_PROBABILITIES[name])
        for name in SENTIMENTS
    }


def model_prediction(probabilities: Column, label: Column) -> Column:
    """Build a ``PREDICTION_FIELDS`` struct for the predicted ``label``, rounding probabilities to four decimals."""
    values = [F.round(F.get(probabilities, i), 4) for i in (label, *LABELS)]
    return F.struct(
        *[
            value.alias(name)
            for name, value in zip(PREDICTION_FIELDS, (sentiment_name(label), *values))
        ]
    )
