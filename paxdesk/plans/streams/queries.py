"""Queries that process all available input as a stream and return the sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxdesk.operators.cleaning import CLEANED_COLUMNS
from paxdesk.operators.new_tickets import REVIEW
from paxdesk.plans.working_store import create_working_store
from paxdesk.sources.schemas import TICKET_COLUMNS
from paxdesk.sources.tables import load, table_path
from paxdesk.sources.workspace import scratch_folder
from paxdesk.streaming import reviews, tickets, triage


def stream_review_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reviews from the uploaded files, processing each file once."""
    cleaned = _run_stream_to_table(
        spark, reviews.stream_uploads, table_path(data_dir, "review_files")
    )
    return cleaned.select(F.col("source_file_id").alias("file_id"), *CLEANED_COLUMNS)


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-day sliding windows in which more than half of a tenant's reviews are negative."""
    return _run_stream_to_table(
        spark, reviews.stream_alerts, table_path(data_dir, "raw_reviews")
    )


def stream_triage_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage the stream of live reviews and return the routed issues."""
    return _run_stream_to_table(
        spark, triage.stream_issues, table_path(data_dir, "triage_requests")
    ).select(
        "request_id",
        "clause_idx",
        "airline",
        "issue_description",
        "sentiment",
        "sentiment_confidence",
        "department",
        "department_confidence",
        "priority",
        "is_actionable",
        "received_at",
    )


def stream_complaint_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per airline and hour."""
    return _run_stream_to_table(
        spark, triage.stream_velocity, table_path(data_dir, "triage_requests")
    )


def stream_urgent_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each airline's urgent reviews into incidents."""
    return _run_stream_to_table(
        spark, triage.stream_bursts, table_path(data_dir, "triage_requests")
    )


def stream_stalled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that marked a ticket in progress and were followed by three days of inactivity."""
    input_paths = table_path(data_dir, "ticket_commands"), table_path(
        data_dir, "support_tickets"
    )
    return _run_stream_to_table(spark, tickets.stream_stalls, *input_paths)


def stream_ticket_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tickets from the stream of live reviews and return those added to the store."""
    store_path, state_dir = create_working_store(spark, data_dir)
    triage.stream_dispatch(
        spark, table_path(data_dir, "triage_requests"), store_path, state_dir
    ).awaitTermination()
    return (
        load(spark, store_path)
        .filter(F.col("origin") == REVIEW)
        .select("request_id", "clause_idx", *TICKET_COLUMNS)
    )


def stream_ticket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of updates and deletes to the store and return the resulting tickets."""
    store_path, state_dir = create_working_store(spark, data_dir)
    tickets.stream_commands(
        spark, table_path(data_dir, "ticket_commands"), store_path, state_dir
    ).awaitTermination()
    output_columns = (
        "ticket_id",
        "airline",
        "department",
        "priority",
        "status",
        "updated_at",
        "resolution_notes",
    )
    return load(spark, store_path).select(*output_columns)


def _run_stream_to_table(
    spark: SparkSession, start_stream: Callable[..., StreamingQuery], *input_paths: str
) -> DataFrame:
    scratch_dir = scratch_folder(spark)
    start_stream(
        spark, *input_paths, f"{scratch_dir}/table", f"{scratch_dir}/state"
    ).awaitTermination()
    return load(spark, f"{scratch_dir}/table")
