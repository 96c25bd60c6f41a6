"""Sentiment trends. Window functions run on one row per tenant and day, so their size is independent of volume."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paxdesk.domain import NEGATIVE
from paxdesk.functions.rates import (
    is_majority_negative,
    net_sentiment,
    percent,
    sentiment_counts,
)
from paxdesk.operators.tenancy import with_tenant
from paxdesk.sources.workspace import materialize

WEEK_DAYS = 7


def daily_sentiment(reviews: DataFrame) -> DataFrame:
    """Count total, negative and positive reviews per tenant and ``review_date``, excluding undated reviews."""
    return (
        _with_review_date(reviews)
        .groupBy("tenant", "review_date")
        .agg(*sentiment_counts())
        .drop("n_neutral")
    )


def sentiment_trend(reviews: DataFrame) -> DataFrame:
    """Compute each tenant's daily and rolling 7-day net sentiment score."""
    window = _daily_window().rangeBetween(1 - WEEK_DAYS, 0)
    positive, negative, total = (
        F.sum(name).over(window) for name in ("n_positive", "n_negative", "n_reviews")
    )
    return daily_sentiment(reviews).withColumns(
        {
            "nss": net_sentiment("n_positive", "n_negative", "n_reviews"),
            "n_reviews_7d": total,
            "nss_7d": net_sentiment(positive, negative, total),
        }
    )


def alert_episodes(reviews: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which more than half of a tenant's reviews were negative."""
    return (
        daily_sentiment(reviews)
        .filter(is_majority_negative("n_negative", "n_reviews"))
        .withColumn(
            "run", F.unix_date("review_date") - F.row_number().over(_daily_window())
        )
        .groupBy("tenant", "run")
        .agg(
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_negative").alias("n_negative"),
        )
        .withColumn("negative_pct", percent("n_negative", "n_reviews"))
        .drop("run")
    )


def complaint_spikes(
    reviews: DataFrame, factor: int = 3, min_complaints: int = 3
) -> DataFrame:
    """Find days when a tenant's complaints exceed ``factor`` times the prior 7-day mean, with the top reason.

    The first week of data is excluded because its baseline is incomplete.
    """
    daily = materialize(
        _with_review_date(reviews.filter(F.col("airline_sentiment") == NEGATIVE))
        .groupBy("tenant", "review_date", F.col("negativereason_clean").alias("reason"))
        .agg(F.count("*").alias("n"))
        .groupBy("tenant", "review_date")
        .agg(
            F.sum("n").alias("n_complaints"),
            F.min(F.struct(-F.col("n"), "reason", "n")).alias("top"),
        )
    )
    count = F.col("n_complaints")
    prior_week_count = F.col("week_before")
    first_day = daily.select(F.min("review_date")).scalar()
    return (
        daily.withColumn(
            "week_before",
            F.zeroifnull(
                F.sum(count).over(_daily_window().rangeBetween(-WEEK_DAYS, -1))
            ),
        )
        .filter(
            (count >= min_complaints) & (WEEK_DAYS * count > factor * prior_week_count)
        )
        .filter(F.datediff("review_date", first_day) >= WEEK_DAYS)
        .select(
            "tenant",
            F.col("review_date").alias("spike_date"),
            "n_complaints",
            (prior_week_count / WEEK_DAYS).alias("baseline"),
            F.col("top.reason").alias("top_reason"),
            F.col("top.n").alias("top_reason_count"),
        )
    )


def sliding_sentiment(
    reviews: DataFrame, duration: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Compute the percentage of negative reviews per tenant and sliding window, for batch or streaming input."""
    return (
        _with_review_date(reviews)
        .groupBy("tenant", F.window("tweet_created", duration, slide))
        .agg(*sentiment_counts())
        .selectExpr(
            "tenant",
            "window.start AS window_start",
            "window.end AS window_end",
            "n_reviews",
            "n_negative",
        )
        .withColumn("negative_pct", percent("n_negative", "n_reviews"))
    )


def _with_review_date(reviews: DataFrame) -> DataFrame:
    dated_reviews = with_tenant(reviews.filter(F.isnotnull("tweet_created")))
    return dated_reviews.withColumn("review_date", F.col("tweet_created").cast("date"))


def _daily_window() -> WindowSpec:
    return Window.partitionBy("tenant").orderBy(F.unix_date("review_date"))
