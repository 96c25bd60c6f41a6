"""Transform annotated raw reviews into the cleaned, labelled review table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import NEGATIVE, NO_REASON, UNKNOWN_AIRLINE
from paxdesk.functions.cleaning import (
    clean_text,
    fill_null,
    sentiment_label,
    survives_cleaning,
)
from paxdesk.functions.rates import percent
from paxdesk.sources.workspace import materialize

CLEANED_COLUMNS = (
    "tweet_id",
    "airline_clean",
    "clean_text",
    "text",
    "airline_sentiment",
    "label",
    "airline_sentiment_confidence",
    "negativereason_clean",
    "char_count",
    "word_count",
    "tweet_created",
)


def clean_reviews(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the text, encode the label, fill defaults and drop invalid rows, without a shuffle.

    The result has the ``keep`` columns followed by ``CLEANED_COLUMNS``. The id, confidence and timestamp columns are
    included only if present in ``raw``.
    """
    cleaned = (
        raw.filter(is_valid_review())
        .withColumns(
            {
                "airline_clean": fill_null("airline", UNKNOWN_AIRLINE),
                "clean_text": clean_text("text"),
                "label": sentiment_label("airline_sentiment"),
                "negativereason_clean": fill_null("negativereason", NO_REASON),
            }
        )
        .withColumns(
            {
                "char_count": F.octet_length("clean_text"),
                "word_count": F.size(F.split("clean_text", " ")),
            }
        )
    )
    available_cols = set(cleaned.columns)
    return cleaned.select(
        *keep, *[name for name in CLEANED_COLUMNS if name in available_cols]
    )


def is_valid_review() -> Column:
    """Check whether a raw review has a known sentiment and enough text. Never evaluates to null."""
    return (
        F.isnotnull("text")
        & F.isnotnull(sentiment_label("airline_sentiment"))
        & survives_cleaning("text")
    )


def rejection_reason() -> Column:
    """Return the reason a raw review is rejected, or null if it is valid."""
    return (
        F.when(F.isnull("text"), "null_text")
        .when(F.isnull("airline_sentiment"), "null_sentiment")
        .when(F.trim("text") == "", "blank_text")
        .when(~survives_cleaning("text"), "short_text")
        .when(F.isnull(sentiment_label("airline_sentiment")), "unknown_sentiment")
    )


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_reviews`` drops, with an added ``reason`` column."""
    return raw.filter(~is_valid_review()).withColumn("reason", rejection_reason())


def cleaning_examples(cleaned: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` reviews by id, with their text before and after cleaning."""
    examples = cleaned.select("tweet_id", "text", "clean_text", "airline_sentiment")
    return examples.orderBy(
        F.asc_nulls_last("tweet_id"), "text", "airline_sentiment"
    ).limit(limit)


def load_summary(raw: DataFrame, top_complaints: int = 5) -> DataFrame:
    """Summarize row retention, review counts by sentiment and airline, and top complaints in a single scan."""
    counts = materialize(
        raw.groupBy(
            is_valid_review().alias("usable"),
            "airline_sentiment",
            fill_null("airline", UNKNOWN_AIRLINE).alias("airline"),
            fill_null("negativereason", NO_REASON).alias("reason"),
        ).agg(F.count("*").alias("n"))
    )
    valid_counts = counts.filter("usable")

    def build_section(name: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.groupBy(
            F.lit(name).alias("section"), F.col(item_col).alias("item")
        ).agg(F.sum("n").alias("n"))

    retention = counts.selectExpr(
        "'rows' AS section",
        "zeroifnull(sum(n)) AS raw",
        "zeroifnull(sum(n) FILTER (WHERE usable)) AS cleaned",
    ).unpivot("section", ["raw", "cleaned"], "item", "n")
    complaints = build_section(
        "complaint",
        valid_counts.filter(F.col("airline_sentiment") == NEGATIVE),
        "reason",
    )
    return (
        retention.union(build_section("sentiment", valid_counts, "airline_sentiment"))
        .union(build_section("airline", valid_counts, "airline"))
        .union(complaints.orderBy(F.desc("n"), "item").limit(top_complaints))
        .select(
            "section",
            "item",
            F.when(F.col("section") == "sentiment", sentiment_label("item")).alias(
                "label"
            ),
            "n",
            percent("n", counts.select(F.sum("n")).scalar()).alias("pct_of_raw"),
        )
    )
