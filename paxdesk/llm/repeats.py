"""Exact substring deduplication: remove all long repeated passages using a bucketed suffix array.

Suffixes are sorted by bucket-pointer refinement (Schürmann and Stoye, 2007), only up to the minimum repeat length;
a suffix's prefix of that length is its *window*. One row per suffix would make the shuffles dozens of times larger than
the corpus, so adjacent suffixes are shuffled together as a *fragment* (see ``suffixes.split_fragments``):

1. Fragments are bucketed by a q-gram that their windows share, so equal windows land in the same bucket.
2. A bucket with a single fragment has no repeats, and one with only copies of a fragment is entirely repeated. Neither
   needs sorting, so only their hashes and offsets are shuffled. Within a bucket, fragments are treated as duplicates if
   their 64-bit hashes match.
3. For the remaining buckets, each distinct fragment is fetched once and a task refines its suffixes to full depth. A
   bucket that is too large for one task is first split across the cluster using progressively longer q-grams.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdesk.llm import suffixes
from paxdesk.llm.frames import (
    left_join_as_struct,
    row_key,
    stored,
    utf8,
    with_struct_fields,
)
from paxdesk.llm.tasks import make_batch_udf, map_batches, map_groups, run_bounds

MIN_BYTES = 200
BUCKET_BYTES = 1 << 20

_SORT_BATCH_BYTES = 1 << 16
_PARTS_PER_SPLIT = 6
_FRAGMENT_KEY = ["bucket", "content"]


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Adds ``removed_spans``, the maximal removed ranges as byte offsets (start, exclusive end) into the UTF-8 text, and
    ``kept_bytes``, the remaining bytes; a span boundary may fall inside a character. All occurrences are removed,
    including overlapping ones and those within a single document. Matches never cross documents. Null text is treated
    as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows count as repeats of each other. IDs are
    only used to distribute the work and may be null.

    ``bucket_bytes`` is the maximum size that a task sorts as one bucket. It does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    join_key = row_key(id_column, text_column)
    text_bytes = utf8(text_column)
    spans = _repeated_spans(
        docs.select(join_key.alias("row"), text_bytes.alias("data")),
        min_bytes,
        bucket_bytes,
    )
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    joined, match_column = left_join_as_struct(
        docs,
        join_key,
        stored(spans.groupBy("row").agg(F.collect_set(packed_span).alias("spans"))),
        "row",
    )
    remove_spans_udf = make_batch_udf(
        docs.sparkSession,
        _remove_spans,
        "removed_spans array<struct<start:int,end:int>>, kept_bytes binary",
    )
    return with_struct_fields(
        joined, remove_spans_udf(text_bytes, F.col(match_column)["spans"])
    ).drop(match_column)


def _repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return (row, start, end) spans that together cover all repeated windows."""
    schema = "row binary, bucket long, content long, start int, length int, anchor int, copies int"
    fragments = stored(map_batches(texts, partial(_emit_fragments, window), schema))
    bucket_stats = fragments.groupBy("bucket").agg(
        F.sum("copies").alias("size"),
        (F.min("content") != F.max("content")).alias("mixed"),
    )
    candidates = stored(
        fragments.join(stored(bucket_stats.filter("size > 1").drop("size")), "bucket")
    )

    span_length = F.col("length") + (F.col("copies") - 1) * (
        F.col("length") - window + 1
    )
    full_spans = candidates.filter("NOT mixed OR copies > 1").select(
        "row", "start", (F.col("start") + span_length).alias("end")
    )
    relative_spans = _sort_buckets(
        _distinct_pieces(candidates.filter("mixed"), texts), window, bucket_bytes
    )
    partial_matches = candidates.filter("mixed AND copies = 1").join(
        relative_spans, _FRAGMENT_KEY
    )
    return full_spans.unionByName(
        partial_matches.selectExpr(
            "row", "start + first AS start", "start + stop AS end"
        )
    )


def _distinct_pieces(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate fragments and attach their bytes and occurrence counts."""
    distinct_fragments = fragments.groupBy(*_FRAGMENT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("row", "start", "length", "anchor")).alias("at"),
    )
    fragment_ref = F.struct(
        *_FRAGMENT_KEY, "copies", "at.anchor", "at.start", "at.length"
    )
    refs_by_row = stored(
        distinct_fragments.groupBy("at.row").agg(
            F.collect_list(fragment_ref).alias("wanted")
        )
    )
    schema = "bucket long, content long, copies long, anchor int, data binary"
    return stored(
        map_batches(
            texts.dropDuplicates(["row"]).join(refs_by_row, "row"),
            _fetch_fragment_bytes,
            schema,
        )
    )


def _sort_buckets(
    fragments: DataFrame, window: int, bucket_bytes: int, n_offsets: int | None = None
) -> DataFrame:
    """Find each fragment's repeated spans (first, stop), given ``n_offsets`` possible anchor offsets per bucket."""
    n_offsets = n_offsets or window - suffixes.anchor_bytes(window) + 1

    def find_spans(df: DataFrame) -> DataFrame:
        return map_groups(
            df,
            "bucket",
            partial(_refine_buckets, window),
            "bucket long, content long, first int, stop int",
        )

    bucket_sizes = fragments.groupBy("bucket").agg(
        F.sum(F.length("data")).alias("bytes")
    )
    oversized_buckets = stored(
        bucket_sizes.filter(F.col("bytes") > bucket_bytes).select("bucket")
    )
    if n_offsets == 1 or oversized_buckets.isEmpty():
        return stored(find_spans(fragments))

    n_offsets = math.ceil(n_offsets / _PARTS_PER_SPLIT)
    parts = stored(
        _split_pieces(
            fragments.join(oversized_buckets, "bucket", "left_semi"), window, n_offsets
        )
    )
    distinct_parts = parts.groupBy(*_FRAGMENT_KEY, "anchor", "data").agg(
        F.sum("copies").alias("copies")
    )
    part_spans = parts.join(
        _sort_buckets(stored(distinct_parts), window, bucket_bytes, n_offsets),
        _FRAGMENT_KEY,
    )
    parent_spans = part_spans.selectExpr(
        "whole.*", "shift + first AS first", "shift + stop AS stop"
    )
    return stored(
        find_spans(
            fragments.join(oversized_buckets, "bucket", "left_anti")
        ).unionByName(parent_spans)
    )


def _split_pieces(fragments: DataFrame, window: int, n_offsets: int) -> DataFrame:
    """Split fragments into parts by grouping their windows into ranges of ``n_offsets`` anchor offsets.

    All windows in a range overlap by ``window - n_offsets + 1`` bytes, and that longer q-gram determines the new bucket
    key. With a single offset the q-gram is the entire window, so no bucket remains oversized.
    """
    anchor = F.col("anchor")
    last_window = F.length("data") - window
    range_ids = F.sequence(
        F.floor((anchor - last_window) / n_offsets), F.floor(anchor / n_offsets)
    )
    overlap_start = (anchor - F.col("range") * n_offsets).cast("int")
    first_start = F.greatest(overlap_start - n_offsets + 1, F.lit(0))
    last_start = F.least(overlap_start, last_window)
    part_bytes = F.substring("data", first_start + 1, last_start - first_start + window)
    return fragments.withColumn("range", F.explode(range_ids)).select(
        F.struct(*_FRAGMENT_KEY).alias("whole"),
        first_start.alias("shift"),
        F.xxhash64(
            "bucket",
            "range",
            F.substring("data", overlap_start + 1, window - n_offsets + 1),
        ).alias("bucket"),
        F.xxhash64(part_bytes).alias("content"),
        "copies",
        (anchor - first_start).alias("anchor"),
        part_bytes.alias("data"),
    )


def _emit_fragments(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        chunks = [
            (np.full(len(columns[0]), row_index), *columns)
            for row_index, data in enumerate(batch["data"].to_pylist())
            for columns in suffixes.split_fragments(data, window)
        ]
        if chunks:
            row_indices, *columns = map(np.concatenate, zip(*chunks))
            yield batch["row"].take(row_indices), *columns


def _fetch_fragment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        texts, row_indices = batch["data"].to_pylist(), pc.list_parent_indices(
            batch["wanted"]
        )
        *passthrough_columns, starts, lengths = batch["wanted"].flatten().flatten()
        locations = zip(
            row_indices.to_pylist(), starts.to_pylist(), lengths.to_pylist()
        )
        yield *passthrough_columns, [
            texts[row_index][start : start + length]
            for row_index, start, length in locations
        ]


def _refine_buckets(window: int, buckets: pa.Table) -> Iterator:
    """Find repeated spans by sorting small buckets in batches that fit in the CPU cache."""
    bucket_bounds = run_bounds(buckets["bucket"].to_numpy())
    byte_offsets = np.cumulative_sum(
        pc.binary_length(buckets["data"]).to_numpy(), include_initial=True
    )[bucket_bounds[:-1]]
    batch_bounds = bucket_bounds[run_bounds(byte_offsets // _SORT_BATCH_BYTES)]
    chunks = []
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        fragments = buckets.slice(start, stop - start)
        fragment_indices, *span_columns = suffixes.repeated_spans(
            fragments["data"].to_pylist(), fragments["copies"].to_numpy(), window
        )
        chunks.append((fragment_indices + start, *span_columns))
    fragment_indices, *span_columns = map(np.concatenate, zip(*chunks))
    yield buckets["bucket"].take(fragment_indices), buckets["content"].take(
        fragment_indices
    ), *span_columns


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[list, bytes]]:
    for data, packed_spans in zip(texts.to_pylist(), spans):
        if not packed_spans.is_valid:
            yield [], data
            continue
        sorted_spans = np.sort(packed_spans.values.to_numpy())
        starts, ends = sorted_spans >> 32, np.maximum.accumulate(
            sorted_spans & 0xFFFFFFFF
        )
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts, ends = [int(starts[0]), *starts[gaps + 1].tolist()], [
            *ends[gaps].tolist(),
            int(ends[-1]),
        ]
        yield list(zip(starts, ends)), b"".join(
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        )
