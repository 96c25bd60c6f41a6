"""Tests for WARC archive round trips and file format compliance."""

import base64
import hashlib
import random
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from paxdesk.llm import queries, warc, warc_format
from tests.comparing import records
from tests.llm.corpus import (
    collect_sorted_by_id,
    random_words,
    table,
    with_extra_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def generate_similar_pages(count: int) -> list[tuple]:
    rng = random.Random(1)
    menu = "".join(f"<li>{word}</li>" for word in random_words(rng, 200))
    return [
        (
            page_id,
            f"https://example.org/{page_id}",
            menu + " ".join(random_words(rng, 30)),
        )
        for page_id in range(count)
    ]


def test_edge_case_rows_round_trip(spark, tmp_path):
    # The second row's URL and HTML deliberately mimic WARC headers to test for header injection.
    rows = [
        (1, None, None),
        (2, "http://example.org/é x\r\nWARC-Type: bad", "é\r\n\r\nWARC/1.1\r\n"),
        (3, "", ""),
    ]
    rows += [
        (10, "u", "same"),
        (9, "v", "same"),
        (9, "v", "same"),
        (None, "w", "same"),
        (4, "x", "long " * 1_500_000),
    ]
    output_dir = str(tmp_path / "with space")
    warc.write_archives(
        with_extra_columns(table(spark, rows, PAGES_SCHEMA), "payload", "original"),
        output_dir,
    )
    actual = collect_sorted_by_id(warc.read_archives(spark, output_dir), "page_id")
    assert [
        (row["page_id"], row["record_type"], row["refers_to"]) for row in actual
    ] == [
        ("1", "response", None),
        ("10", "revisit", "9"),
        ("2", "response", None),
        ("3", "revisit", "1"),
        ("4", "response", None),
        ("9", "response", None),
        ("9", "response", None),
        (None, "revisit", "9"),
    ]
    payloads = {
        page_id and str(page_id): (html or "").encode() for page_id, _, html in rows
    }
    for row in actual:
        payload = payloads[row["page_id"]]
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            sha1(payload),
        )
        assert row["payload"] == (payload if row["record_type"] == "response" else None)
    assert [actual[0]["url"], actual[2]["url"]] == [
        "about:blank",
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20bad",
    ]


def test_revisits_reference_original_response_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = table(
        spark,
        [(1, "a", "four"), (2, "b", "four"), (3, "c", "abc"), (4, "d", "abc")],
        PAGES_SCHEMA,
    ).coalesce(1)
    capture_time = datetime(2024, 5, 1, tzinfo=timezone.utc)
    warc.write_archives(
        pages, str(tmp_path), min_revisit_bytes=4, captured_at=capture_time
    )
    (archive_path,) = tmp_path.glob("*.warc.zst")
    with archive_path.open("rb") as stream:
        headers = {
            fields["page-id"]: fields for fields, _ in warc_format.read_file(stream)
        }
    assert [headers[page_id]["warc-type"] for page_id in "1234"] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert (
        headers["2"]["warc-refers-to"]
        == headers["1"]["warc-record-id"]
        != headers["2"]["warc-record-id"]
    )
    assert (headers["2"]["warc-refers-to-target-uri"], headers["2"]["warc-date"]) == (
        "a",
        "2024-05-01T00:00:00Z",
    )


def test_archive_has_dictionary_frame_followed_by_one_frame_per_record(spark, tmp_path):
    warc.write_archives(
        table(spark, generate_similar_pages(300), PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
    )
    (archive_path,) = tmp_path.glob("*.warc.zst")
    content = archive_path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    remaining = content[8 + size :]
    decompressed_records = []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        decompressed_records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert magic == 0x184D2A5D and len(decompressed_records) == 300
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in decompressed_records
    )
    assert (
        len(content)
        < sum(
            len(zstandard.compress(record, warc_format.COMPRESSION_LEVEL))
            for record in decompressed_records
        )
        / 2
    )


def test_rolls_over_files_ignores_orphans_and_detects_corruption(spark, tmp_path):
    pages = table(spark, generate_similar_pages(120), PAGES_SCHEMA)
    manifest = records(warc.write_archives(pages, str(tmp_path), file_bytes=8_000))
    assert len(manifest) > 3 and all(
        (tmp_path / row["file"]).stat().st_size == row["n_bytes"] for row in manifest
    )
    first_archive = tmp_path / manifest[0]["file"]
    (tmp_path / "part-of-a-lost-executor.warc.zst").write_bytes(
        first_archive.read_bytes()
    )
    assert sorted(
        int(row.page_id) for row in warc.read_archives(spark, str(tmp_path)).collect()
    ) == list(range(120))

    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages, str(tmp_path))
    first_archive.write_bytes(first_archive.read_bytes()[:-20])
    with pytest.raises(PythonException):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_on_sample_pages(spark, small_data):
    first_id_by_payload, expected = {}, []
    for page in collect_sorted_by_id(
        queries.corpus_table(spark, small_data, "pages"), "page_id"
    ):
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected.append((page["page_id"], len(payload), sha1(payload), *record_fields))
    assert (
        sorted(map(tuple, queries.archived_pages(spark, small_data).collect()))
        == expected
    )
