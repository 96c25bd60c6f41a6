"""Read and write WARC 1.1 records in files compressed with a Zstandard dictionary.

Each file starts with a skippable frame containing the dictionary. Every record is then compressed as a separate frame,
so it can be read independently while the dictionary still exploits redundancy across records.
"""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

# The magic number of the skippable frame that the WARC Zstandard specification reserves for the dictionary.
DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)

DICTIONARY_BYTES = 110 << 10
SAMPLE_BYTES = 4 << 20
COMPRESSION_LEVEL = 6

_LINE_END = b"\r\n"
_SAMPLE_PIECE_BYTES = 16 << 10
_MIN_SAMPLES = 16
_MIN_DICTIONARY_BYTES = 1 << 10


def sha1_label(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting header fields that are None. Values must not contain line breaks."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", _LINE_END, header.encode(), _LINE_END, block, _LINE_END * 2]
    )


def write_file(stream: BinaryIO, records: Iterator[bytes], file_bytes: int) -> int:
    """Write records until the iterator is exhausted or the file reaches ``file_bytes``, and return the record count.

    ``records`` must not be empty. The dictionary is trained on the file's first records, up to ``SAMPLE_BYTES``.
    """
    sample, sampled_bytes = [], 0
    for record in records:
        sample.append(record)
        if (sampled_bytes := sampled_bytes + len(record)) >= min(
            SAMPLE_BYTES, file_bytes
        ):
            break
    dictionary = _train_dictionary(sample)
    dictionary_data = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, write_checksum=True
    ).compress(dictionary.as_bytes())
    stream.write(
        DICTIONARY_FRAME + struct.pack("<I", len(dictionary_data)) + dictionary_data
    )

    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    for n_records, record in enumerate(chain(sample, records), 1):
        stream.write(compressor.compress(record))
        if n_records >= len(sample) and stream.tell() >= file_bytes:
            break
    return n_records


def read_file(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Raise on a corrupt record."""
    dictionary = None
    if stream.read(4) == DICTIONARY_FRAME:
        dictionary_data = stream.read(struct.unpack("<I", stream.read(4))[0])
        is_compressed = dictionary_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dictionary_data) if is_compressed else dictionary_data
        )
    else:
        stream.seek(0)
    reader = io.BufferedReader(
        zstandard.ZstdDecompressor(dictionary).stream_reader(
            stream, read_across_frames=True
        )
    )
    while version := reader.readline():
        fields = read_fields(reader)
        block = reader.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or reader.read(4) != _LINE_END * 2:
            raise ValueError(f"Damaged WARC record {fields.get('warc-record-id', '')}")
        yield fields, block


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header lines up to the first blank line into a dict keyed by lowercase field name."""
    fields = {}
    while line := stream.readline().rstrip(_LINE_END):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    samples = [
        record[offset : offset + _SAMPLE_PIECE_BYTES]
        for record in records
        for offset in range(0, min(len(record), SAMPLE_BYTES), _SAMPLE_PIECE_BYTES)
    ]
    size = min(
        DICTIONARY_BYTES, max(_MIN_DICTIONARY_BYTES, sum(map(len, samples)) // 20)
    )
    # Dictionary training fails with too few samples, so repeat them for very small files.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=512, d=8, split_point=1.0, accel=4, level=COMPRESSION_LEVEL
    )
