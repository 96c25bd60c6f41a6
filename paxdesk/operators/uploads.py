"""Parse CSV uploads of annotated reviews, quarantine invalid records and select the latest upload per review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.functions import csv_text
from paxdesk.functions.arrays import bind, literal_array
from paxdesk.operators.cleaning import CLEANED_COLUMNS, clean_reviews, rejection_reason
from paxdesk.operators.sequences import (
    SEGMENT,
    with_window_measures,
    max_before,
    max_overall,
    sum_before,
    sum_overall,
)
from paxdesk.operators.shaping import compute_once
from paxdesk.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    join_lookup,
    join_skewed,
)
from paxdesk.sources.csv_folder import CsvFolder
from paxdesk.sources.workspace import materialize

FILE_COLUMNS = ("file_id", "file_name", "uploaded_at")
REVIEW_COLUMNS = (
    "tweet_id",
    "airline",
    "airline_sentiment",
    "airline_sentiment_confidence",
    "negativereason",
    "text",
    "tweet_created",
)
REQUIRED_COLUMNS = ("airline", "airline_sentiment", "negativereason", "text")

# The cleaned table tracks each row's source upload so that later corrections can be merged into it.
SOURCE_COLUMNS = {"file_id": "source_file_id", "uploaded_at": "source_uploaded_at"}
TABLE_COLUMNS = (*CLEANED_COLUMNS, *SOURCE_COLUMNS.values())

_BYTE_ORDER_MARK = "\ufeff"
_CONVERSIONS = {
    "tweet_id": csv_text.as_integer,
    "airline_sentiment_confidence": csv_text.as_decimal,
    "tweet_created": csv_text.as_utc_time,
}


def records_from_files(uploads: DataFrame) -> DataFrame:
    """Split each ``csv_text`` into one row per ``record``, with its file's layout. ``record_no`` 0 is the header."""
    split_files = uploads.select(
        *FILE_COLUMNS, csv_text.records("csv_text").alias("records")
    )
    is_unclosed = csv_text.ends_in_quotes(F.try_element_at("records", F.lit(-1)))
    with_layout = _with_layout(
        split_files.withColumn("unclosed", is_unclosed), F.get("records", 0)
    )
    return with_layout.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    ).drop("records")


def records_from_folder(folder: CsvFolder) -> DataFrame:
    """Return the records of all CSV files in a folder, plus one rejected row per non-CSV file."""
    records = records_from_files(folder.whole_files())
    lines = folder.lines_of_large_files()
    if not lines.isEmpty():
        records = records.unionByName(records_from_lines(lines))
    non_csv_files = folder.other_files().withColumn("file_fault", F.lit("not_csv"))
    return records.unionByName(non_csv_files, allowMissingColumns=True)


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Build records like ``records_from_files``, from files read in parallel as ``block``, ``line_no`` and ``line``."""
    keys = ["file_name"]
    order_by = ["block", "line_no"]
    line = F.col("line")
    with_boundaries = _with_record_ends(
        lines.withColumn(SEGMENT, F.col("block")), keys, order_by
    )
    record_lines = materialize(
        with_boundaries.filter(~(F.col("ends_record") & line.isin("", "\r")))
    )
    joined_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, line)))["line"], "\n"
    )
    records = materialize(
        with_window_measures(
            record_lines,
            keys,
            order_by,
            record_no=sum_before(F.col("ends_record").cast("int")),
        )
        .groupBy(*FILE_COLUMNS, "unclosed", "record_no")
        .agg(F.regexp_replace(joined_lines, r"\r\z", "").alias("record"))
    )
    layouts = _with_layout(
        records.filter("record_no = 0").select(*keys, "unclosed", "record"),
        F.col("record"),
    )
    return join_lookup(
        records.drop("unclosed"),
        materialize(layouts.drop("record")),
        keys,
        "inner",
        ["record_no"],
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed review columns. ``reason`` holds the parse error, or null if there is none.

    Headers are dropped, except that a rejected file keeps its header so that it is reported even without data rows.
    """

    def extract_fields(fields: Column) -> Column:
        values = F.transform(
            "positions", lambda position: csv_text.field_value(F.get(fields, position))
        )
        is_truncated = (
            F.octet_length(F.array_join(fields, ",")) < F.octet_length("record")
        ).alias("cut_short")
        return F.struct(
            (F.size(fields) - F.col("width")).alias("surplus"),
            is_truncated,
            values.alias("values"),
        )

    body = records.filter("record_no > 0 OR file_fault IS NOT NULL")
    width_diff = F.col("fields.surplus")
    width_error = F.when(width_diff < 0, "too_few_fields").when(
        width_diff > 0, "too_many_fields"
    )
    reason = F.coalesce(
        "file_fault",
        F.when(F.col("fields.cut_short"), "text_after_closing_quote"),
        width_error,
    )
    values = [
        F.get("fields.values", index).alias(name)
        for index, name in enumerate(REVIEW_COLUMNS)
    ]
    return (
        compute_once(body, "fields", bind(csv_text.fields("record"), extract_fields))
        .select(
            *FILE_COLUMNS,
            F.col("record_no").cast("bigint"),
            "record",
            reason.alias("reason"),
            *values
        )
        .withColumns(
            {name: convert(F.col(name)) for name, convert in _CONVERSIONS.items()}
        )
    )


def readable_reviews(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed raw reviews with their source file metadata."""
    return parsed.filter(F.isnull("reason")).select(
        *FILE_COLUMNS, "record_no", *REVIEW_COLUMNS
    )


def cleaned_uploads(parsed: DataFrame) -> DataFrame:
    """Clean successfully parsed reviews and return ``TABLE_COLUMNS`` plus ``record_no``."""
    cleaned = clean_reviews(
        readable_reviews(parsed), keep=[*SOURCE_COLUMNS, "record_no"]
    )
    return cleaned.withColumnsRenamed(SOURCE_COLUMNS).select(
        *TABLE_COLUMNS, "record_no"
    )


def unreadable_records(parsed: DataFrame) -> DataFrame:
    """Return rejected files and malformed records, with the raw record text and the ``reason``."""
    return parsed.filter(F.isnotnull("reason")).select(
        "file_id", "file_name", "record_no", "record", "reason"
    )


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return every record excluded from the cleaned table, with the ``stage`` that rejected it and the ``reason``."""
    stage = F.when(F.isnull("reason"), "cleaning").otherwise("reading").alias("stage")
    reason = F.coalesce("reason", rejection_reason()).alias("reason")
    return parsed.select(
        "file_id", "file_name", "record_no", "record", stage, reason
    ).filter(F.isnotnull("reason"))


def latest_uploads(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming file per review id, if it is newer than every stored source for that id.

    Both inputs identify their file by ``source_uploaded_at`` and ``source_file_id``; a null source sorts as the oldest.
    ``is_new`` flags ids that are not stored yet.
    """
    incoming_ids = incoming.select("tweet_id").distinct()
    if fits_broadcast(incoming_ids):
        stored = stored.join(F.broadcast(incoming_ids), "tweet_id", "left_semi")
    source = F.struct("source_uploaded_at", "source_file_id")
    sources = incoming.select("tweet_id", source.alias("offered")).unionByName(
        stored.select("tweet_id", source.alias("held")), allowMissingColumns=True
    )
    latest = sources.groupBy("tweet_id").agg(
        F.max("offered").alias("offered"), F.max("held").alias("held")
    )
    return latest.filter(
        "offered IS NOT NULL AND (held IS NULL OR offered > held)"
    ).select("tweet_id", "offered.source_file_id", F.isnull("held").alias("is_new"))


def filter_to_latest_uploads(incoming: DataFrame, latest: DataFrame) -> DataFrame:
    """Keep incoming rows from the latest upload for each review id, including duplicates."""
    join_keys = ["tweet_id", "source_file_id"]
    return join_skewed(
        incoming,
        latest,
        join_keys,
        "left_semi",
        ["record_no"],
        find_hot_keys(incoming, join_keys),
    )


def _with_record_ends(
    lines: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Add the per-line ``ends_record`` and per-file ``unclosed`` flags without reading a whole file in one task.

    Each line is evaluated from both starting states: outside and inside a quoted field. If both end in the same state,
    the line resets the quote state to that value. Otherwise it preserves or toggles the state. The state after any
    line is therefore that of the last reset, flipped once per later toggle, as counted by a running sum. In a file
    with an unclosed quote, every line ends a record.
    """
    line = F.col("line")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    scanned = lines.withColumns(
        {
            "opens": csv_text.ends_in_quotes(line),
            "stays_open": csv_text.ends_in_quotes(F.concat(F.lit('"'), line)),
        }
    )
    toggle = (opens & ~stays_open).cast("int")
    counts = with_window_measures(
        scanned,
        keys,
        order_by,
        turns_before=sum_before(toggle),
        turns=sum_overall(toggle),
    )
    reset = F.when(
        opens == stays_open,
        F.struct(
            *order_by, (opens.cast("int") + F.col("turns_before")).alias("parity")
        ),
    )
    states = with_window_measures(
        counts,
        keys,
        order_by,
        settled_before=max_before(reset),
        settled_last=max_overall(reset),
    )

    def in_quotes(last_reset_col: str, toggle_count_col: str) -> Column:
        return (
            F.zeroifnull(F.col(last_reset_col)["parity"]) + F.col(toggle_count_col)
        ) % 2 == 1

    is_unclosed = in_quotes("settled_last", "turns")
    continues = F.when(
        in_quotes("settled_before", "turns_before"), stays_open
    ).otherwise(opens)
    return states.select(
        *lines.columns,
        is_unclosed.alias("unclosed"),
        (is_unclosed | ~continues).alias("ends_record")
    )


def _with_layout(uploads: DataFrame, header: Column) -> DataFrame:
    """Add each file's column count (``width``), review column ``positions`` and validation error (``file_fault``)."""
    names = F.transform(
        csv_text.fields(F.replace(header, F.lit(_BYTE_ORDER_MARK))),
        csv_text.field_value,
    )
    missing_cols = F.array_except(literal_array(REQUIRED_COLUMNS), "names")
    known_cols = F.filter("names", lambda name: name.isin(*REVIEW_COLUMNS))
    file_error = (
        F.when(F.isnull("names"), "empty_file")
        .when(F.col("unclosed"), "unclosed_quote")
        .when(
            F.size(missing_cols) > 0,
            F.concat(F.lit("missing_column: "), F.array_join(missing_cols, ", ")),
        )
        .when(
            F.size(known_cols) > F.size(F.array_distinct(known_cols)), "repeated_column"
        )
    )
    positions = F.transform(
        literal_array(REVIEW_COLUMNS),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layout = {
        "width": F.size("names"),
        "positions": positions,
        "file_fault": file_error,
    }
    return (
        compute_once(uploads, "names", names)
        .withColumns(layout)
        .drop("names", "unclosed")
    )
