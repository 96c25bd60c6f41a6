"""Rule-based priority assignment for issues."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.domain import HIGH, LOW, MEDIUM, NEGATIVE, PRIORITIES, URGENT
from paxdesk.functions.arrays import literal_array
from paxdesk.functions.words import contains_any
from paxdesk.lexicon import Lexicon

# Operational complaints above this confidence get high priority. A single negative word is not enough to exceed it.
HIGH_CONFIDENCE_THRESHOLD = 0.85


def priority(
    lowered: Column,
    department: Column,
    sentiment: Column,
    confidence: Column,
    lexicon: Lexicon,
) -> Column:
    """Assign URGENT, HIGH or MEDIUM to complaints, and LOW to everything else."""
    is_long_delay = contains_any(lowered, lexicon.delay_phrases) & contains_any(
        lowered, lexicon.long_wait_phrases
    )
    is_serious = department.isin(*lexicon.operational_departments) & (
        (confidence > HIGH_CONFIDENCE_THRESHOLD)
        | contains_any(lowered, lexicon.serious_phrases)
    )
    is_misconduct = (department == lexicon.conduct_department) & contains_any(
        lowered, lexicon.misconduct_phrases
    )
    return (
        F.when(sentiment != NEGATIVE, LOW)
        .when(contains_any(lowered, lexicon.urgent_phrases) | is_long_delay, URGENT)
        .when(is_serious | is_misconduct, HIGH)
        .otherwise(MEDIUM)
    )


def priority_rank(priority_name: Column) -> Column:
    """Return the rank of a priority, from 1 (highest) to 4 (lowest)."""
    return F.array_position(literal_array(PRIORITIES), priority_name)
