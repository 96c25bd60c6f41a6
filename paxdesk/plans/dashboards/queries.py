"""Queries for the review dashboards."""

from pyspark.sql import DataFrame, SparkSession

from paxdesk.jobs.reviews import available_reviews
from paxdesk.operators import cleaning, kpis, search, sketches, trends
from paxdesk.plans.reviews.queries import clean_reviews
from paxdesk.sources.tables import read_table, table_path


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per airline and overall, using the ``cleaned_reviews`` table if it exists."""
    reviews = available_reviews(
        spark,
        table_path(data_dir, "cleaned_reviews"),
        table_path(data_dir, "raw_reviews"),
    )
    return kpis.executive_dashboard(
        reviews, read_table(spark, data_dir, "support_tickets")
    )


def airline_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by net sentiment score."""
    return kpis.rank_airlines(_reviews_for_counts(spark, data_dir))


def airline_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by airline and annotated sentiment."""
    return kpis.sentiment_distribution(_reviews_for_counts(spark, data_dir))


def top_complaint_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent complaint categories per tenant and overall."""
    return kpis.top_complaint_reasons(_reviews_for_counts(spark, data_dir))


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's daily and rolling 7-day net sentiment score."""
    return trends.sentiment_trend(_reviews_for_counts(spark, data_dir))


def negative_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which more than half of a tenant's reviews were negative."""
    return trends.alert_episodes(_reviews_for_counts(spark, data_dir))


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a tenant's complaints spike above the prior 7-day baseline."""
    return trends.complaint_spikes(_reviews_for_counts(spark, data_dir))


def search_review_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 150 matches for each operational keyword, per tenant and overall."""
    return search.search_ledger(clean_reviews(spark, data_dir))


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reviews and texts per tenant and month."""
    return sketches.distinct_reviews(clean_reviews(spark, data_dir))


def _reviews_for_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reviews for reports that never read ``clean_text``; column pruning leaves only the scan cost."""
    return cleaning.clean_reviews(read_table(spark, data_dir, "raw_reviews"))
