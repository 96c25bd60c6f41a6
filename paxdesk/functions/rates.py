"""Count and rate metrics shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.domain import SENTIMENTS


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(100.0 * _to_column(numerator), denominator)


def net_sentiment(
    positive: Column | str, negative: Column | str, total: Column | str
) -> Column:
    """Compute the net sentiment score: percent positive minus percent negative, from -100 to 100."""
    return percent(_to_column(positive) - _to_column(negative), total)


def is_majority_negative(negative: Column | str, total: Column | str) -> Column:
    """Check the alert condition: the negative count is more than half of the total."""
    return 2 * _to_column(negative) > _to_column(total)


def sentiment_counts() -> list[Column]:
    """Return the ``n_reviews``, ``n_negative``, ``n_neutral`` and ``n_positive`` aggregates for cleaned reviews.

    Annotations are matched exactly, so ``Negative`` only counts towards ``n_reviews``.
    """
    annotation = F.col("airline_sentiment")
    class_counts = [
        F.count_if(annotation == name).alias(f"n_{name}") for name in SENTIMENTS
    ]
    return [F.count("*").alias("n_reviews"), *class_counts]


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
