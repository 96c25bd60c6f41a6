"""Streaming jobs for annotated reviews. ``state`` is a per-stream folder for the checkpoint and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paxdesk.functions.rates import is_majority_negative
from paxdesk.operators import uploads as upload_rules
from paxdesk.operators.cleaning import clean_reviews
from paxdesk.operators.trends import sliding_sentiment
from paxdesk.sources import files, schemas
from paxdesk.sources.csv_folder import CsvFolder, list_files
from paxdesk.sources.tables import Source
from paxdesk.sources.versioned import DELETED
from paxdesk.sources.workspace import cached
from paxdesk.streaming.runner import MicroBatch, Pace, read_stream, start


def stream_uploads(
    spark: SparkSession, uploads: Source, cleaned: str, state: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Clean the files that arrive as rows of ``uploads`` and append their reviews to the ``cleaned`` table."""

    def write_batch(batch: MicroBatch) -> None:
        _write_parsed_records(
            batch, upload_rules.records_from_files(batch.rows), cleaned, state
        )

    return start(
        read_stream(spark, uploads, schemas.REVIEW_FILES, pace),
        write_batch,
        state,
        pace,
    )


def stream_csv_folder(
    spark: SparkSession, folder: str, cleaned: str, state: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Watch a folder recursively for new CSV files and append their cleaned reviews to the ``cleaned`` table.

    Only file paths are streamed, up to ``files_per_batch`` at a time. Contents are read the same way as in batch jobs.
    """

    def write_batch(batch: MicroBatch) -> None:
        if paths := [row.path for row in batch.rows.collect()]:
            new_files = CsvFolder(batch.rows.sparkSession, folder, paths)
            _write_parsed_records(
                batch, upload_rules.records_from_folder(new_files), cleaned, state
            )

    return start(
        list_files(pace.reader(spark), files.require_path(spark, folder)).select(
            "path"
        ),
        write_batch,
        state,
        pace,
    )


def stream_alerts(
    spark: SparkSession, raw: Source, alerts: str, state: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the ``alerts`` table of one-day sliding windows in which over half of a tenant's reviews are negative.

    Only windows changed by a batch are written. An alert is deleted when its negative rate drops to 50% or less.
    """

    def write_batch(batch: MicroBatch) -> None:
        changes = batch.rows.withColumn(
            DELETED, ~is_majority_negative("n_negative", "n_reviews")
        )
        batch.table(alerts).merge(changes, ["tenant", "window_start"])

    windows = sliding_sentiment(
        clean_reviews(read_stream(spark, raw, schemas.RAW_REVIEWS, pace))
    )
    return start(windows, write_batch, state, pace, output_mode="update")


def _write_parsed_records(
    batch: MicroBatch, records: DataFrame, cleaned: str, state: str
) -> None:
    with cached(upload_rules.parse_records(records)) as parsed:
        batch.append_to(
            f"{state}/quarantine/records", upload_rules.quarantined_records(parsed)
        )
        batch.append_to(cleaned, upload_rules.cleaned_uploads(parsed).drop("record_no"))
