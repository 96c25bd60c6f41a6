"""Jobs that load, clean, merge and publish annotated reviews.

``uploads`` is a CSV file, a folder searched recursively for CSV files, or a table with one file per row. Each job scans
and parses the uploads once, and reuses the result for both its output table and its quarantine table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.jobs.results import Results
from paxdesk.operators import cleaning, tenancy
from paxdesk.operators import uploads as upload_rules
from paxdesk.operators.skew import repartition_for_write
from paxdesk.sources import files, schemas
from paxdesk.sources.csv_folder import CsvFolder
from paxdesk.sources.tables import Source, load, load_if_present, local_table
from paxdesk.sources.tenant_folders import tenant_folder
from paxdesk.sources.versioned import VersionedTable
from paxdesk.sources.workspace import cached


def parse_uploads(spark: SparkSession, uploads: Source) -> DataFrame:
    """Parse the uploads into typed records, with a rejection reason for each malformed record.

    Raises an error if the path is missing or contains neither CSV files nor an uploads table.
    """
    if isinstance(uploads, str):
        folder = CsvFolder(spark, uploads)
        if folder.holds_csv():
            return upload_rules.parse_records(upload_rules.records_from_folder(folder))
        if not folder.holds_parquet() or "csv_text" not in load(spark, uploads).columns:
            raise FileNotFoundError(
                f"There is neither a CSV file nor a table of uploads at {uploads}"
            )
    return upload_rules.parse_records(
        upload_rules.records_from_files(load(spark, uploads, schemas.REVIEW_FILES))
    )


def available_reviews(spark: SparkSession, cleaned: str, raw: str) -> DataFrame:
    """Load the cleaned table, falling back to cleaning the raw CSV or Parquet reviews, then to an empty DataFrame."""
    if (cleaned_df := load_if_present(spark, cleaned)) is not None:
        return cleaned_df.drop(*upload_rules.SOURCE_COLUMNS.values())
    if not files.exists(spark, raw):
        return cleaning.clean_reviews(local_table(spark, [], schemas.RAW_REVIEWS))
    if not raw.endswith(".parquet") and CsvFolder(spark, raw).holds_csv():
        return upload_rules.cleaned_uploads(parse_uploads(spark, raw)).select(
            *cleaning.CLEANED_COLUMNS
        )
    return cleaning.clean_reviews(load(spark, raw, schemas.RAW_REVIEWS))


def ingest_reviews(
    spark: SparkSession, uploads: Source, raw: str, results: str
) -> DataFrame:
    """Load uploaded CSV files into the typed table ``raw``, quarantining unreadable records and files."""
    writer = Results(spark, results)
    with cached(parse_uploads(spark, uploads)) as parsed:
        rejected = writer.quarantine(upload_rules.unreadable_records(parsed), "records")
        raw_df = _overwrite_table(
            VersionedTable(spark, raw), upload_rules.readable_reviews(parsed), parsed
        )
    rejected_counts = rejected.selectExpr(
        "count_if(record_no > 0) AS records_rejected",
        "count_if(zeroifnull(record_no) = 0) AS files_rejected",
    )
    writer.report({"rows_loaded": raw_df.count(), **rejected_counts.first().asDict()})
    return raw_df


def load_reviews(
    spark: SparkSession, uploads: Source, cleaned: str, results: str
) -> DataFrame:
    """Parse and clean uploaded CSV files into the table ``cleaned``, quarantining and counting rejected records."""
    writer = Results(spark, results)
    with cached(parse_uploads(spark, uploads)) as parsed:
        rejected = writer.quarantine(
            upload_rules.quarantined_records(parsed), "records"
        )
        cleaned_df = _overwrite_table(
            VersionedTable(spark, cleaned),
            upload_rules.cleaned_uploads(parsed).drop("record_no"),
            parsed,
        )

    n_cleaned = cleaned_df.count()
    rejected_counts = dict(
        rejected.filter("record_no > 0").groupBy("stage").count().collect()
    )
    n_unreadable = rejected_counts.get("reading", 0)
    n_dropped = rejected_counts.get("cleaning", 0)
    writer.report(
        {
            "rejected_on_reading": n_unreadable,
            "raw_rows": n_cleaned + n_dropped,
            "dropped_in_cleaning": n_dropped,
            "cleaned_rows": n_cleaned,
            "retained_pct": (
                100 * n_cleaned / (n_cleaned + n_dropped)
                if n_cleaned + n_dropped
                else None
            ),
            "examples": [
                row.asDict() for row in cleaning.cleaning_examples(cleaned_df).collect()
            ],
        }
    )
    return cleaned_df


def clean_review_table(spark: SparkSession, raw: Source, cleaned: str) -> DataFrame:
    """Clean raw reviews into the table ``cleaned``, adding null lineage columns so uploads can be merged later."""
    lineage = {
        "source_file_id": F.lit(None).cast("bigint"),
        "source_uploaded_at": F.lit(None).cast("timestamp_ntz"),
    }
    cleaned_df = cleaning.clean_reviews(load(spark, raw, schemas.RAW_REVIEWS))
    return VersionedTable(spark, cleaned).replace(cleaned_df.withColumns(lineage))


def quarantine_rejected_reviews(
    spark: SparkSession, raw: Source, results: str
) -> DataFrame:
    """Quarantine the raw reviews dropped during cleaning, with their rejection reasons."""
    rejected = cleaning.rejected_reviews(load(spark, raw, schemas.RAW_REVIEWS))
    return Results(spark, results).quarantine(rejected, "reviews")


def merge_uploads(
    spark: SparkSession, uploads: Source, cleaned: str, results: str
) -> DataFrame:
    """Upsert new and corrected reviews into the table ``cleaned``, keeping the latest upload per ``tweet_id``.

    Each row records its source upload, so the merge is idempotent and independent of file order and batching.
    """
    table = VersionedTable(spark, cleaned)
    writer = Results(spark, results)
    existing = table.read()
    parsed = parse_uploads(spark, uploads)
    missing_id_reason = F.when(F.isnull("tweet_id"), "missing_tweet_id")
    validated = parsed.withColumn("reason", F.coalesce("reason", missing_id_reason))

    with (
        cached(validated),
        cached(upload_rules.cleaned_uploads(validated)) as incoming,
        cached(upload_rules.latest_uploads(existing, incoming)) as latest,
    ):
        writer.quarantine(upload_rules.quarantined_records(validated), "records")
        counts = latest.selectExpr(
            "count_if(is_new) AS ids_added", "count_if(NOT is_new) AS ids_replaced"
        ).first()
        table.merge(
            upload_rules.filter_to_latest_uploads(incoming, latest).select(
                *upload_rules.TABLE_COLUMNS
            ),
            ["tweet_id"],
        )
    writer.report(counts.asDict())
    return table.read()


def publish_by_tenant(
    spark: SparkSession, cleaned: Source, published: str
) -> DataFrame:
    """Write cleaned reviews partitioned by tenant, to be read with ``read_tenant_reviews``."""
    reviews = repartition_for_write(
        tenancy.with_tenant(load(spark, cleaned)), ["tenant"]
    )
    return VersionedTable(spark, published).replace(reviews, tenant_folder("tenant"))


def _overwrite_table(
    table: VersionedTable, df: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Overwrite the table. To prevent data loss, raise if it is non-empty and the uploads have no readable records."""
    if (
        table.exists
        and upload_rules.readable_reviews(parsed).isEmpty()
        and not table.read().isEmpty()
    ):
        raise FileNotFoundError(
            f"The uploads hold no readable record; {table.path} is left as it is"
        )
    return table.replace(df)
