"""Queries that ingest and clean annotated reviews."""

from pyspark.sql import DataFrame, SparkSession

from paxdesk.jobs import reviews as jobs
from paxdesk.operators import cleaning
from paxdesk.operators.uploads import REVIEW_COLUMNS
from paxdesk.sources.tables import read_table_repartitioned, read_table
from paxdesk.sources.workspace import scratch_folder


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files and return the parseable records as typed rows."""
    scratch_dir = scratch_folder(spark)
    uploads = read_table_repartitioned(spark, data_dir, "review_files")
    return jobs.ingest_reviews(
        spark, uploads, f"{scratch_dir}/raw", scratch_dir
    ).select("file_id", *REVIEW_COLUMNS)


def review_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch ETL job on the uploaded CSV files and return the cleaned table."""
    scratch_dir = scratch_folder(spark)
    uploads = read_table_repartitioned(spark, data_dir, "review_files")
    return jobs.load_reviews(
        spark, uploads, f"{scratch_dir}/cleaned", scratch_dir
    ).select(*cleaning.CLEANED_COLUMNS)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid historical reviews, cleaned and labelled."""
    return cleaning.clean_reviews(
        read_table_repartitioned(spark, data_dir, "raw_reviews")
    )


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the reviews rejected during cleaning and return them with the rejection reason."""
    raw_reviews = read_table(spark, data_dir, "raw_reviews")
    rejected = jobs.quarantine_rejected_reviews(
        spark, raw_reviews, scratch_folder(spark)
    )
    return rejected.select("tweet_id", "airline", "airline_sentiment", "text", "reason")


def cleaning_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three reviews with the lowest IDs, before and after cleaning."""
    return cleaning.cleaning_examples(clean_reviews(spark, data_dir))


def etl_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row retention, review counts by sentiment and airline, and the top five complaints."""
    return cleaning.load_summary(read_table(spark, data_dir, "raw_reviews"))


def upsert_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded reviews and corrections into the cleaned historical reviews and return the result."""
    scratch_dir = scratch_folder(spark)
    uploads = read_table_repartitioned(spark, data_dir, "review_files")
    jobs.clean_review_table(
        spark,
        read_table_repartitioned(spark, data_dir, "raw_reviews"),
        f"{scratch_dir}/cleaned",
    )
    return jobs.merge_uploads(
        spark, uploads, f"{scratch_dir}/cleaned", scratch_dir
    ).drop("source_uploaded_at")


def publish_tenant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned reviews partitioned by tenant and read them back."""
    return jobs.publish_by_tenant(
        spark, clean_reviews(spark, data_dir), scratch_folder(spark)
    )
