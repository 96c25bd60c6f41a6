"""Write web pages to dictionary-compressed WARC files and read them back.

Tasks stream the files through PyArrow, so the folder must be on a file system that both PyArrow and Spark can access
from every node. Each file is written under a hidden temporary name and renamed once complete. The folder's manifest, a
Parquet table committed by Spark, lists only the files of committed task attempts, so orphaned files from a lost
executor are never read.
"""

import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.llm import warc_format
from paxdesk.llm.frames import digest, stored, utf8
from paxdesk.llm.tasks import BATCH_BYTES, map_batches
from paxdesk.sources import files

FILE_BYTES = 1 << 30

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id string, url string, refers_to string,"
    " payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row to ``.warc.zst`` files in a folder with no existing archive, and return the manifest.

    The payload is the UTF-8 encoded HTML; null is treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a response record, and its duplicates become revisit records
    without a payload. Rows tied on that id are all responses, and null ids sort last. Characters not allowed in a URI
    are percent-encoded, and a null or empty URL becomes ``about:blank``. Other columns are not archived. Empty input
    produces an empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_column).alias("id"),
        utf8(url_column).alias("url"),
        utf8(html_column).alias("payload"),
    )
    rows = rows.withColumn("content", digest(F.col("payload")))

    first_page = F.min(
        F.struct(F.col("id").isNull().alias("nameless"), "id", "url")
    ).alias("original")
    groups = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_page, F.count("*").alias("n"))
    )
    originals = stored(groups.filter("n > 1").drop("n"))
    is_revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(
        F.col("original.id")
    )
    records = rows.join(originals, "content", "left").select(
        F.col("id").cast("string"),
        "url",
        "payload",
        F.when(is_revisit, F.col("original.id").cast("string")).alias("original_id"),
        F.col("original.url").alias("original_url"),
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition, files.qualify_path(spark, folder), date, file_bytes
    )
    map_batches(records, write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of an archive with their record counts and sizes in bytes."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per record, with ids as strings. A corrupt or truncated file fails the job.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. For a response record they are
    verified against ``payload``. A revisit record has no payload, so they come from its headers, and ``refers_to``
    holds the id of the original page.
    """
    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        repartitioned,
        partial(_read_partition, files.qualify_path(spark, folder)),
        _RECORD_SCHEMA,
    )


def arrow_uri(folder: str) -> str:
    """Convert a qualified Hadoop path to a percent-encoded PyArrow URI, mapping ``s3a`` and ``s3n`` to ``s3``."""
    return quote(re.sub(r"^s3[an]:", "s3:", folder), safe=":/@")


def _record_id(date: str, page_id: str | None, url: bytes, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page_id, url, payload_digest))).urn}>"


def _build_record(
    date: str,
    page_id: str | None,
    url: bytes,
    payload: bytes,
    original_id: str | None,
    original_url: bytes,
):
    def encode_uri(raw_url: bytes) -> str:
        return quote(raw_url, safe=string.punctuation) or DEFAULT_TARGET_URI

    payload_digest = warc_format.sha1_label(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, url, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(url),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id and quote(page_id),
    }
    if original_id is None:
        return warc_format.format_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original_id, original_url, payload_digest),
        "WARC-Refers-To-Target-URI": encode_uri(original_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": quote(original_id),
    }
    return warc_format.format_record(fields, http_header)


def _write_partition(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    fs, path = FileSystem.from_uri(arrow_uri(folder))
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    records = (_build_record(date, *row) for row in rows)
    for file_index, first_record in enumerate(records):
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        checksum = hashlib.sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            n_records = warc_format.write_file(
                stream,
                _iter_with_checksum(checksum, chain([first_record], records)),
                file_bytes,
            )
            n_bytes = stream.tell()
        # The name includes the checksum, so a task retry can only overwrite a file with identical content.
        file_name = f"part-{TaskContext.get().partitionId():05}-{file_index:03}-{checksum.hexdigest()[:16]}.warc.zst"
        fs.move(temp_path, f"{path}/{file_name}")
        yield [file_name], [n_records], [n_bytes]


def _iter_with_checksum(checksum, records: Iterator[bytes]) -> Iterator[bytes]:
    for record in records:
        checksum.update(record)
        yield record


def _read_partition(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator:
    fs, path = FileSystem.from_uri(arrow_uri(folder))
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, buffered_bytes, n_records = [], 0, 0
        with fs.open_input_file(f"{path}/{entry['file']}") as stream:
            for fields, block in warc_format.read_file(stream):
                if buffered_bytes >= BATCH_BYTES:
                    yield map(list, zip(*rows))
                    rows, buffered_bytes = [], 0
                rows.append((entry["file"], *_parse_page(fields, block)))
                buffered_bytes, n_records = (
                    buffered_bytes + len(block) + sum(map(len, fields.values())),
                    n_records + 1,
                )
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} holds {n_records} records instead of {entry['n_records']}"
            )
        yield map(list, zip(*rows))


def _parse_page(fields: dict[str, str], block: bytes) -> tuple:
    http_message = io.BytesIO(block)
    http_message.readline()
    payload = None
    size = int(warc_format.read_fields(http_message)["content-length"])
    if fields["warc-type"] == "response":
        payload = http_message.read()
        if (len(payload), warc_format.sha1_label(payload)) != (
            size,
            fields["warc-payload-digest"],
        ):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its headers"
            )
    page_id, refers_to = (
        fields.get(name) and unquote(fields[name])
        for name in ("page-id", "refers-to-page-id")
    )
    payload_digest = fields["warc-payload-digest"].removeprefix("sha1:")
    id_and_type = fields["warc-record-id"], fields["warc-type"]
    return (
        *id_and_type,
        page_id,
        fields["warc-target-uri"],
        refers_to,
        size,
        payload_digest,
        payload,
    )
