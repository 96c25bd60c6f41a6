"""Department routing based on anchor word matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.functions.arrays import argmax, literal_array, array_sum
from paxdesk.functions.words import count_keyword_matches
from paxdesk.lexicon import Lexicon

ANCHOR_ENGINE = "anchors"

# Score per anchor word, score-to-confidence scaling, and the default confidence when no anchor word matches.
SCORE_PER_WORD = 1.5
BASE_CONFIDENCE = 0.70
CONFIDENCE_PER_POINT = 0.08
MAX_CONFIDENCE = 0.95
DEFAULT_CONFIDENCE = 0.65


def department_scores(matches: Column, lexicon: Lexicon) -> Column:
    """Return an array with one score per department, in lexicon order."""
    return F.array(
        *[
            count_keyword_matches(matches, anchors) * SCORE_PER_WORD
            for anchors in lexicon.anchor_words.values()
        ]
    )


def best_department(scores: Column, lexicon: Lexicon) -> Column:
    """Return the first department with the highest score, or the default department if all scores are zero."""
    top_department = F.get(literal_array(lexicon.departments), argmax(scores))
    return F.when(F.array_max(scores) > 0, top_department).otherwise(
        lexicon.default_department
    )


def department_confidence(scores: Column) -> Column:
    """Compute the confidence score for the selected department."""
    max_score = F.array_max(scores)
    confidence = F.round(
        F.least(
            F.lit(MAX_CONFIDENCE), BASE_CONFIDENCE + CONFIDENCE_PER_POINT * max_score
        ),
        4,
    )
    return F.when(max_score > 0, confidence).otherwise(DEFAULT_CONFIDENCE)


def ranked_candidates(scores: Column, lexicon: Lexicon) -> Column:
    """Rank all departments by descending score as ``array<struct<candidate, score, score_share, candidate_rank>>``."""
    total = F.greatest(F.lit(1.0), array_sum(scores))
    ranking = F.sort_array(
        F.transform(
            scores, lambda score, i: F.struct((-score).alias("lead"), i.alias("at"))
        )
    )
    return F.transform(
        ranking["at"],
        lambda department_idx, rank_idx: F.struct(
            F.get(literal_array(lexicon.departments), department_idx).alias(
                "candidate"
            ),
            F.get(scores, department_idx).alias("score"),
            F.round(F.get(scores, department_idx) / total, 4).alias("score_share"),
            (rank_idx + 1).alias("candidate_rank"),
        ),
    )
