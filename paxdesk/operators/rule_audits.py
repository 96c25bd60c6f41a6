"""Evaluate the triage rules against the annotated labels of cleaned reviews."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.domain import LABELS, NEGATIVE, NEGATIVE_LABEL, POSITIVE, SENTIMENTS
from paxdesk.functions.cleaning import sentiment_label
from paxdesk.functions.words import find_keywords
from paxdesk.lexicon import AIRLINE_LEXICON, Lexicon
from paxdesk.operators import triage
from paxdesk.sources.tables import local_table


def word_audit(cleaned: DataFrame, lexicon: Lexicon = AIRLINE_LEXICON) -> DataFrame:
    """Count reviews by label for each sentiment word, and compute how often the label matches the word's polarity."""
    polarities = local_table(
        cleaned.sparkSession,
        [
            *product(lexicon.positive_words, [POSITIVE]),
            *product(lexicon.negative_words, [NEGATIVE]),
        ],
        "word string, polarity string",
    )
    label_counts = [
        F.count_if(F.col("label") == label).alias(f"n_{name}")
        for label, name in enumerate(SENTIMENTS)
    ]
    counts = (
        cleaned.select(
            "label",
            F.explode(find_keywords(F.lower("text"), lexicon.sentiment_words)).alias(
                "word"
            ),
        )
        .groupBy("word")
        .agg(F.count("*").alias("n_reviews"), *label_counts)
    )
    agreement_count = F.when(
        F.col("polarity") == POSITIVE, F.col("n_positive")
    ).otherwise(F.col("n_negative"))
    word_stats = polarities.join(counts, "word", "left").fillna(0)
    return word_stats.withColumn(
        "agreement", F.try_divide(agreement_count, "n_reviews")
    )


def sentiment_confusion(
    cleaned: DataFrame, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Build the confusion matrix of annotated labels against lexicon predictions, including all nine cells."""
    is_mixed = F.least("positive_hits", "negative_hits") > 0
    counts = (
        triage.score_sentiment(cleaned, "text", lexicon)
        .groupBy("label", sentiment_label("sentiment").alias("prediction"))
        .agg(F.count("*").alias("n"), F.count_if(is_mixed).alias("n_mixed"))
    )
    return (
        local_table(
            cleaned.sparkSession,
            list(product(LABELS, LABELS)),
            "label int, prediction int",
        )
        .join(counts, ["label", "prediction"], "left")
        .fillna(0)
        .withColumn(
            "share_of_label",
            F.try_divide("n", F.sum("n").over(Window.partitionBy("label"))),
        )
    )


def reason_crosstab(
    cleaned: DataFrame, lexicon: Lexicon = AIRLINE_LEXICON
) -> DataFrame:
    """Cross-tabulate negative reviews by annotated complaint category and the department their full text routes to."""
    return (
        triage.route_departments(
            cleaned.filter(F.col("label") == NEGATIVE_LABEL), "text", lexicon
        )
        .groupBy("negativereason_clean", "department")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.array_max("department_scores") == 0).alias("n_unmatched"),
        )
        .withColumn(
            "share_of_reason",
            F.col("n") / F.sum("n").over(Window.partitionBy("negativereason_clean")),
        )
    )
