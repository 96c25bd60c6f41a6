"""Tests for the review load, merge and publish jobs. All CSV inputs, including malformed ones, are synthetic."""

import bz2
import csv
import gzip
import io
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from paxdesk.jobs import reviews as jobs
from paxdesk.operators import search, tenancy, uploads
from paxdesk.operators.cleaning import CLEANED_COLUMNS
from paxdesk.plans.reviews.queries import clean_reviews
from paxdesk.sources import csv_folder, schemas
from paxdesk.sources.tables import load, local_table, read_table, table_path
from paxdesk.sources.tenant_folders import read_tenant_reviews
from paxdesk.sources.versioned import VersionedTable
from paxdesk.streaming.reviews import stream_uploads
from tests.awkward_data import build_edge_case_tables, write_rows
from tests.comparing import assert_same_rows, read_report, records, run_reference_sql

HEADER = "tweet_id,airline,airline_sentiment,negativereason,text,tweet_created\n"


def write_files(directory: Path, contents: dict[str, str]) -> str:
    directory.mkdir()
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.fixture
def awkward_files() -> dict[str, str]:
    return {name: text for _, name, _, text in build_edge_case_tables()["review_files"]}


def test_directory_ingestion_matches_csv_module(spark, tmp_path, awkward_files):
    expected = []
    for name, text in awkward_files.items():
        header, *rows = csv.reader(io.StringIO(text, newline=""))
        for record in [
            dict(zip(header, row))
            for row in rows
            if len(row) == len(header) and "text" in header
        ]:
            expected.append(
                {
                    "file_name": name,
                    **{key: record[key] or None for key in uploads.REQUIRED_COLUMNS},
                }
            )

    input_dir = write_files(tmp_path / "in", awkward_files)
    raw_df = jobs.ingest_reviews(spark, input_dir, f"{tmp_path}/raw", str(tmp_path))

    assert_same_rows(raw_df.select("file_name", *uploads.REQUIRED_COLUMNS), expected)
    assert read_report(tmp_path)["rows_loaded"] == len(expected)


def test_quarantines_malformed_input_and_loads_valid_records(spark, tmp_path):
    valid_record = '1,A,negative,,"two\r\nlines, ""quoted""",2024-03-09 19:30:00 -0700'
    contents = {
        "good.csv": f"\N{BYTE ORDER MARK}{HEADER}{valid_record}\n2,A\n1,2,3,4,5,6,7",
        "no_text.csv": "airline,airline_sentiment\nA,negative\n",
        "unclosed.csv": HEADER + '3,A,negative,,"oops,\n',
        "twice.csv": "text," + HEADER,
        "blank.csv": "\n",
        "notes.txt": "not an upload",
    }
    raw_df = jobs.ingest_reviews(
        spark, write_files(tmp_path / "in", contents), f"{tmp_path}/raw", str(tmp_path)
    )

    assert [
        tuple(row)
        for row in raw_df.select("tweet_id", "text", "tweet_created").collect()
    ] == [(1, 'two\r\nlines, "quoted"', datetime(2024, 3, 10, 2, 30))]
    assert {
        (row.file_name, row.reason)
        for row in load(spark, f"{tmp_path}/quarantine/records").collect()
    } == {
        ("good.csv", "too_few_fields"),
        ("good.csv", "too_many_fields"),
        ("no_text.csv", "missing_column: negativereason, text"),
        ("unclosed.csv", "unclosed_quote"),
        ("twice.csv", "repeated_column"),
        ("blank.csv", "empty_file"),
        ("notes.txt", "not_csv"),
    }
    assert read_report(tmp_path) == {
        "rows_loaded": 1,
        "records_rejected": 4,
        "files_rejected": 5,
    }


@pytest.mark.parametrize("whole_file_bytes", [csv_folder.WHOLE_FILE_BYTES, 0])
def test_malformed_quotes_do_not_affect_other_records(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    # Generate synthetic reviews with malformed quoting.
    rng = random.Random(3)
    texts = (
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "a"], k=rng.randint(1, 7)))
        for _ in range(150)
    )
    raw_fields = ['9" screen', 'a ""b', 'ends"'] * 17 + [
        '"' + text.replace('"', '""') + '"' for text in texts
    ]
    body = "".join(
        f"{i},A,negative,{rng.choice(raw_fields)},{field},\n"
        for i, field in enumerate(raw_fields)
    )
    contents = {
        "stray.csv": f'{HEADER}-1,A,negative,,"9" screen,\n{body}-2,A,negative,,x,,"a"b\n',
        "unclosed.csv": f'{HEADER}{body}-3,A,negative,9" screen,"oops,\nmore\n',
    }
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", whole_file_bytes)
    parsed = jobs.parse_uploads(
        split_session, write_files(tmp_path / "in", contents)
    ).collect()

    expected = [
        (int(fields[0]), *fields[3:5])
        for fields in csv.reader(io.StringIO(body, newline=""))
    ]
    assert (
        sorted(
            (row.tweet_id, row.negativereason, row.text)
            for row in parsed
            if not row.reason
        )
        == expected
    )
    rejected = [(row.file_name, row.reason) for row in parsed if row.reason]
    assert set(rejected) == {
        ("stray.csv", "text_after_closing_quote"),
        ("unclosed.csv", "unclosed_quote"),
    }
    assert rejected.count(("stray.csv", "text_after_closing_quote")) == 2


def test_split_read_of_large_files_matches_whole_file_read(
    spark, tmp_path, awkward_files, monkeypatch
):
    input_dir = write_files(tmp_path / "in", awkward_files)
    expected = records(jobs.parse_uploads(spark, input_dir))

    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    split_session.conf.set("spark.sql.files.openCostInBytes", 0)
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 2300)

    assert (
        csv_folder.CsvFolder(split_session, input_dir)
        .lines_of_large_files()
        .filter("block > 0")
        .count()
        > 0
    )
    assert_same_rows(jobs.parse_uploads(split_session, input_dir), expected)


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        jobs.load_reviews(
            spark, f"{tmp_path}/nowhere", f"{tmp_path}/cleaned", str(tmp_path)
        )


def test_load_is_idempotent_and_row_counts_reconcile(
    spark, tmp_path, awkward_files, awkward_data
):
    input_dir = write_files(tmp_path / "in", awkward_files)
    for _ in range(2):
        jobs.load_reviews(spark, input_dir, f"{tmp_path}/cleaned", str(tmp_path))

    cleaned_df = load(spark, f"{tmp_path}/cleaned")
    assert_same_rows(
        cleaned_df.select(*CLEANED_COLUMNS),
        run_reference_sql("review_etl_job", awkward_data),
    )
    report = read_report(tmp_path)
    n_records = sum(
        sum(map(bool, csv.reader(io.StringIO(text, newline="")))) - 1
        for text in awkward_files.values()
    )
    assert (
        report["rejected_on_reading"]
        + report["dropped_in_cleaning"]
        + report["cleaned_rows"]
        == n_records
    )
    assert report["retained_pct"] == pytest.approx(
        100 * report["cleaned_rows"] / report["raw_rows"]
    )
    lowest_ids = sorted(
        row.tweet_id for row in cleaned_df.dropna(subset="tweet_id").collect()
    )[:3]
    assert [example["tweet_id"] for example in report["examples"]] == lowest_ids


def test_merge_is_independent_of_upload_order_and_batching(
    spark, tmp_path, awkward_data
):
    target_path = f"{tmp_path}/cleaned"
    files_df = read_table(spark, awkward_data, "review_files")
    old_ids_df = jobs.clean_review_table(
        spark, table_path(awkward_data, "raw_reviews"), target_path
    ).select("tweet_id")
    added_count = 0
    for batch_filter in ("file_id > 8", "file_id <= 8", "true"):
        merged_df = jobs.merge_uploads(
            spark, files_df.filter(batch_filter), target_path, str(tmp_path)
        )
        added_count += read_report(tmp_path)["ids_added"]

    assert_same_rows(
        merged_df.drop("source_uploaded_at"),
        run_reference_sql("upsert_cleaned_reviews", awkward_data),
    )
    assert read_report(tmp_path) == {"ids_added": 0, "ids_replaced": 0}
    assert added_count == merged_df.select("tweet_id").subtract(old_ids_df).count()
    assert (
        load(spark, f"{tmp_path}/quarantine/records")
        .filter("reason = 'missing_tweet_id'")
        .count()
        > 0
    )


def test_tenant_read_scans_only_its_partition(spark, tmp_path, awkward_data):
    cleaned_df = clean_reviews(spark, awkward_data)
    jobs.publish_by_tenant(spark, cleaned_df.limit(5), str(tmp_path))
    published_df = jobs.publish_by_tenant(spark, cleaned_df, str(tmp_path))

    for tenant in ("NordWing", " nordwing", "AÉRO/SUD", ""):
        tenant_df = read_tenant_reviews(spark, str(tmp_path), tenant)
        assert_same_rows(
            tenant_df.drop("tenant"),
            tenancy.filter_reviews_by_tenant(cleaned_df, tenant),
        )
        assert spark.read.parquet(*tenant_df.inputFiles()).select(
            "tenant"
        ).distinct().collect() == [(tenant.lower(),)]
    assert read_tenant_reviews(spark, str(tmp_path), "Nobody").count() == 0
    assert (
        read_tenant_reviews(spark, str(tmp_path)).count()
        == published_df.count()
        == cleaned_df.count()
    )


def test_dashboards_fall_back_from_cleaned_to_raw_to_empty(spark, tmp_path):
    cleaned_path = f"{tmp_path}/cleaned"
    raw_path = f"{tmp_path}/in"

    def read_clean_texts() -> list[str]:
        reviews_df = jobs.available_reviews(spark, cleaned_path, raw_path)
        assert tuple(reviews_df.columns) == CLEANED_COLUMNS
        return [row.clean_text for row in reviews_df.collect()]

    assert read_clean_texts() == []
    write_files(Path(raw_path), {"one.csv": HEADER + "1,A,neutral,,From the file,\n"})
    assert read_clean_texts() == ["from the file"]
    jobs.load_reviews(spark, raw_path, cleaned_path, str(tmp_path))
    Path(raw_path, "two.csv").write_text(HEADER + "2,A,neutral,,Not loaded yet,\n")
    assert read_clean_texts() == ["from the file"]


def test_search_matches_first_page_of_reference_results(spark, awkward_data):
    tenant_df = tenancy.filter_reviews_by_tenant(
        clean_reviews(spark, awkward_data), "NORDWING"
    )
    actual_df = search.search_reviews(tenant_df, "Lost|Missing", limit=9)
    expected = [
        {name: row[name] for name in search.LEDGER_COLUMNS}
        for row in run_reference_sql("search_review_ledger", awkward_data)
        if (row["scope"], row["keyword"]) == ("nordwing", "Lost|Missing")
        and row["match_no"] <= 9
    ]
    assert_same_rows(actual_df, expected)


def test_list_airlines_returns_sorted_distinct_names(spark, awkward_data):
    names = Counter(
        row["airline_clean"] for row in run_reference_sql("clean_reviews", awkward_data)
    )
    assert [
        row[0]
        for row in tenancy.list_airlines(clean_reviews(spark, awkward_data)).collect()
    ] == sorted(names)


@pytest.mark.parametrize("whole_file_bytes", [csv_folder.WHOLE_FILE_BYTES, 0])
def test_nested_and_compressed_files_are_loaded(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", whole_file_bytes)
    codecs = {
        "a.csv": bytes,
        "04-01/a.csv": bytes,
        "day=2/x/b +é.CSV.gz": gzip.compress,
        "c.csv.bz2": bz2.compress,
    }
    for tweet_id, (name, compress) in enumerate(codecs.items()):
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            compress(f'{HEADER}{tweet_id},A,neutral,,"two\nlines",\n'.encode())
        )
    loaded = jobs.ingest_reviews(
        spark, f"{tmp_path}/in box", f"{tmp_path}/raw", str(tmp_path)
    ).collect()
    assert sorted((row.tweet_id, row.file_name) for row in loaded) == list(
        enumerate(codecs)
    )
    assert len({row.file_id for row in loaded}) == 4 and {
        row.text for row in loaded
    } == {"two\nlines"}


def test_load_without_valid_files_preserves_existing_table(spark, tmp_path):
    cleaned_path = f"{tmp_path}/cleaned"
    valid_dir = write_files(
        tmp_path / "good", {"a.csv": HEADER + "1,A,neutral,,Still here,\n"}
    )
    jobs.load_reviews(spark, f"{valid_dir}/a.csv", cleaned_path, str(tmp_path))
    for name, contents in {
        "empty": {},
        "foreign": {"a.xlsx": "?"},
        "rejected": {"a.csv": "x,y\n1,2\n"},
    }.items():
        with pytest.raises(FileNotFoundError):
            jobs.load_reviews(
                spark,
                write_files(tmp_path / name, contents),
                cleaned_path,
                str(tmp_path),
            )
    assert [row.text for row in load(spark, cleaned_path).collect()] == ["Still here"]


def test_uploads_table_is_scanned_once_without_shuffle(spark, awkward_data, capsys):
    jobs.parse_uploads(spark, table_path(awkward_data, "review_files")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "steps", [("load", "stream", "merge"), ("stream", "merge", "stream", "merge")]
)
def test_load_stream_and_merge_share_one_table(spark, tmp_path, steps):
    cleaned_path = f"{tmp_path}/cleaned"
    out_dir = str(tmp_path)

    def make_upload(day: int, ids: list[int]) -> tuple:
        lines = "".join(f"{tweet_id},A,neutral,,from day {day},\n" for tweet_id in ids)
        return day, f"{day}.csv", datetime(2024, 4, day), HEADER + lines

    expected = {}
    for i, step in enumerate(steps):
        if step == "merge":
            older = make_upload(1, list(expected))
            newer = make_upload(20 + i, [max(expected)])
            jobs.merge_uploads(
                spark,
                local_table(spark, [older, newer], schemas.REVIEW_FILES),
                cleaned_path,
                out_dir,
            )
            expected[max(expected)] = 20 + i
            continue
        ids = [2 * i, 2 * i + 1]
        write_rows(
            tmp_path / f"{step}/{i}.parquet", "review_files", [make_upload(10 + i, ids)]
        )
        expected |= dict.fromkeys(ids, 10 + i)
        if step == "load":
            jobs.load_reviews(spark, f"{tmp_path}/load", cleaned_path, out_dir)
        else:
            stream_uploads(
                spark, f"{tmp_path}/stream", cleaned_path, f"{tmp_path}/state"
            ).awaitTermination()

    actual = sorted(
        map(
            tuple,
            load(spark, cleaned_path)
            .select("tweet_id", "source_file_id", "text")
            .collect(),
        )
    )
    assert actual == [
        (tweet_id, day, f"from day {day}") for tweet_id, day in sorted(expected.items())
    ]
    with pytest.raises(ValueError, match="no column file_id"):
        VersionedTable(spark, cleaned_path).append(
            load(spark, cleaned_path).withColumnRenamed("source_file_id", "file_id")
        )
