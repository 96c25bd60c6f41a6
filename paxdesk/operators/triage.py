"""Review triage: split reviews into clauses and assign each a sentiment, department and priority.

Redelivered requests are exact duplicates and are counted once. Deduplication is the only shuffle: it leaves the rows
partitioned by request, so grouping clauses by request later needs no further shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import NEGATIVE, NEUTRAL, PROBABILITY_COLUMNS, UNKNOWN_AIRLINE
from paxdesk.functions import routing, sentiment
from paxdesk.functions.clauses import clauses
from paxdesk.functions.cleaning import fill_null_or_empty
from paxdesk.functions.priority import priority
from paxdesk.functions.words import count_keyword_matches, find_keywords
from paxdesk.lexicon import AIRLINE_LEXICON, Lexicon
from paxdesk.operators.shaping import compute_once, update_where

MIN_REQUEST_LENGTH = 3

ISSUE_FIELDS = (
    "clause_idx",
    "issue_description",
    "department",
    "department_confidence",
    "sentiment",
    "sentiment_confidence",
    "priority",
    "is_actionable",
)

# Takes a DataFrame with lexicon predictions and the name of its text column; returns it with updated predictions.
Scorer = Callable[[DataFrame, str], DataFrame]


def valid_deliveries(requests: DataFrame) -> DataFrame:
    """Keep deliveries that meet the minimum text length, including duplicates, and fill in missing airlines."""
    valid = requests.filter(F.length("text") >= MIN_REQUEST_LENGTH)
    return valid.withColumn("airline", fill_null_or_empty("airline", UNKNOWN_AIRLINE))


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``."""
    return df.dropDuplicates(["request_id"])


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request that meets the minimum text length."""
    return deduplicate_requests(valid_deliveries(requests))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request whose text is null or too short, with the rejection ``reason``."""
    reason = F.when(F.isnull("text"), "null_text").when(
        F.length("text") < MIN_REQUEST_LENGTH, "short_text"
    )
    return deduplicate_requests(
        requests.withColumn("reason", reason).filter(F.isnotnull("reason"))
    )


def split_clauses(reviews: DataFrame, into: str = "issue_description") -> DataFrame:
    """Explode ``text`` into one row per clause, with a zero-based ``clause_idx``."""
    return reviews.select(
        "*", F.posexplode(clauses(F.col("text"))).alias("clause_idx", into)
    )


def score_sentiment(
    df: DataFrame, text_col: str, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Add keyword hit counts, ``sentiment``, ``sentiment_confidence`` and class probabilities for a text column."""
    return _with_sentiment(
        _with_matched_words(df, text_col, lexicon.sentiment_words), lexicon
    ).drop("found_words")


def route_departments(
    df: DataFrame, text_col: str, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Add ``department_scores``, ``department``, ``department_confidence`` and ``routing_engine`` from anchor words."""
    return _with_department(
        _with_matched_words(df, text_col, lexicon.routing_words), lexicon
    ).drop("found_words")


def department_candidates(
    df: DataFrame, text_col: str, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Return one row per text and candidate ``department``, with its score, share, rank and ``is_routed`` flag."""
    return (
        route_departments(df, text_col, lexicon)
        .select(
            "*",
            F.inline(routing.ranked_candidates(F.col("department_scores"), lexicon)),
        )
        .withColumns(
            {
                "is_routed": F.expr("candidate = department"),
                "department": F.col("candidate"),
            }
        )
        .drop("candidate", "department_scores", "department_confidence")
    )


def score_priority(
    df: DataFrame, text_col: str, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Add ``priority`` and ``is_actionable``. Requires ``department``, ``sentiment`` and ``sentiment_confidence``."""
    label = F.col("sentiment")
    priority_level = priority(
        F.lower(text_col),
        F.col("department"),
        label,
        F.col("sentiment_confidence"),
        lexicon,
    )
    return df.withColumns(
        {"priority": priority_level, "is_actionable": label == NEGATIVE}
    )


def model_fallback_scorer(model: Callable[[DataFrame, Column], DataFrame]) -> Scorer:
    """Build a scorer that falls back to a model for texts the lexicon scored neutral, recording this in ``decided_by``.

    ``model`` must add a ``verdict`` column for the given text column. Already classified texts are passed as empty
    strings.
    """

    def scorer(scored: DataFrame, text_col: str) -> DataFrame:
        is_neutral = F.col("sentiment") == NEUTRAL
        prediction_cols = {
            name: F.col(f"verdict.{name}") for name in sentiment.PREDICTION_FIELDS
        }
        predictions = model(scored, F.when(is_neutral, F.col(text_col)).otherwise(""))
        return update_where(
            predictions, is_neutral, {**prediction_cols, "decided_by": F.lit("model")}
        ).drop("verdict")

    return scorer


def comparison_scorer(
    baseline: Scorer | None, lexicon: Lexicon = AIRLINE_LEXICON
) -> Scorer:
    """Build a scorer that only adds the ``baseline`` scorer's results as ``old_sentiment`` and ``old_priority``."""

    def scorer(scored: DataFrame, text_col: str) -> DataFrame:
        prediction_cols = (*sentiment.PREDICTION_FIELDS, "decided_by")
        snapshot = scored.withColumn("_held", F.struct(*prediction_cols))
        rescored = score_priority(
            baseline(snapshot, text_col) if baseline else snapshot, text_col, lexicon
        )
        input_cols = [
            F.col(f"_held.{name}") if name in prediction_cols else name
            for name in scored.columns
        ]
        return rescored.select(
            *input_cols,
            *[F.col(name).alias(f"old_{name}") for name in ("sentiment", "priority")],
        )

    return scorer


def assess_texts(
    df: DataFrame,
    text_col: str,
    lexicon: Lexicon = AIRLINE_LEXICON,
    scorers: Sequence[Scorer] = (),
) -> DataFrame:
    """Score each text as one clause. ``scorers`` may override sentiment and department before priority is assigned."""
    matched = _with_matched_words(
        df, text_col, lexicon.sentiment_words + lexicon.routing_words
    )
    scored = _with_department(_with_sentiment(matched, lexicon), lexicon).drop(
        "found_words"
    )
    for scorer in scorers:
        scored = scorer(scored, text_col)
    return score_priority(scored, text_col, lexicon)


def find_issues(
    reviews: DataFrame,
    lexicon: Lexicon = AIRLINE_LEXICON,
    scorers: Sequence[Scorer] = (),
) -> DataFrame:
    """Return one scored row per clause of ``text``, keeping the review's columns."""
    return assess_texts(split_clauses(reviews), "issue_description", lexicon, scorers)


def triage_issues(
    requests: DataFrame,
    lexicon: Lexicon = AIRLINE_LEXICON,
    scorers: Sequence[Scorer] = (),
) -> DataFrame:
    """Build the flat issue table, with one row per clause of each valid request."""
    return find_issues(valid_requests(requests), lexicon, scorers)


def triage_reviews(
    requests: DataFrame,
    lexicon: Lexicon = AIRLINE_LEXICON,
    sentiment_scorer: Scorer | None = None,
    department_scorer: Scorer | None = None,
    issue_fields: Sequence[str] = ISSUE_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per valid request, with its overall sentiment, target departments and nested issues.

    ``keep`` lists additional request columns to pass through.
    """
    reviews = score_sentiment(valid_requests(requests), "text", lexicon)
    if sentiment_scorer:
        reviews = sentiment_scorer(reviews, "text")
    overall = F.struct(
        F.col("sentiment").alias("overall_sentiment"),
        F.col("sentiment_confidence").alias("overall_confidence"),
        *PROBABILITY_COLUMNS,
        *keep,
    )
    scorers = [scorer for scorer in (sentiment_scorer, department_scorer) if scorer]
    return (
        find_issues(
            reviews.select("request_id", "airline", "text", overall.alias("overall")),
            lexicon,
            scorers,
        )
        .groupBy("request_id", "airline")
        .agg(
            F.first("overall").alias("overall"),
            F.sort_array(F.collect_list(F.struct(*issue_fields))).alias("issues"),
        )
        .select(
            "request_id",
            "airline",
            "overall.*",
            F.size("issues").alias("total_issues"),
            F.sort_array(F.array_distinct("issues.department")).alias(
                "target_departments"
            ),
            "issues",
        )
    )


def _with_matched_words(
    df: DataFrame, text_col: str, keywords: Sequence[str]
) -> DataFrame:
    return compute_once(df, "found_words", find_keywords(F.lower(text_col), keywords))


def _with_sentiment(matched: DataFrame, lexicon: Lexicon) -> DataFrame:
    found_words = F.col("found_words")
    label = F.col("sentiment")
    hits = F.greatest("positive_hits", "negative_hits")
    return (
        matched.withColumn(
            "positive_hits", count_keyword_matches(found_words, lexicon.positive_words)
        )
        .withColumn(
            "negative_hits", count_keyword_matches(found_words, lexicon.negative_words)
        )
        .withColumn(
            "sentiment",
            sentiment.sentiment_from_hits(
                F.col("positive_hits"), F.col("negative_hits")
            ),
        )
        .withColumn("sentiment_confidence", sentiment.sentiment_confidence(label, hits))
        .withColumns(
            sentiment.class_probabilities(label, F.col("sentiment_confidence"))
        )
        .withColumn(
            "decided_by", F.when(label == NEUTRAL, "default").otherwise("lexicon")
        )
    )


def _with_department(matched: DataFrame, lexicon: Lexicon) -> DataFrame:
    scores = F.col("department_scores")
    scored = matched.withColumn(
        "department_scores", routing.department_scores(F.col("found_words"), lexicon)
    )
    return scored.withColumns(
        {
            "department": routing.best_department(scores, lexicon),
            "department_confidence": routing.department_confidence(scores),
            "routing_engine": F.lit(routing.ANCHOR_ENGINE),
        }
    )
