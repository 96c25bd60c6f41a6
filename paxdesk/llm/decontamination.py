"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts are tokenised into words: runs of digits, ASCII letters (lowercased) and non-ASCII characters. The automaton
indexes every window (word n-gram) of the benchmark, so a single scan of a document finds all matches.

A benchmark too large for one automaton is sharded. A fingerprint takes hundreds of times less memory than a window in
an automaton, so the corpus is prefiltered by fingerprint and the additional shards scan only the candidate documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paxdesk.llm.frames import (
    left_join_as_struct,
    row_key,
    stored,
    utf8,
    with_struct_fields,
)
from paxdesk.llm.tasks import make_batch_udf, map_batches

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# An automaton takes about 50 bytes of memory in each Python worker for each byte of its windows.
AUTOMATON_BYTES = 4 << 20
# Approximate number of fingerprints (8 bytes each) broadcast per pass over the corpus.
FINGERPRINTS_PER_PASS = 1 << 23

# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
_NORMAL_BYTES = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
_WINDOWS_AT_ONCE = 1 << 14
_HITS = "n_words long, hit_spans array<struct<start:int,end:int,first_word:int,n_words:int>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Scan the full text of each document and annotate the words that match a benchmark window.

    A window is ``window_words`` consecutive words of one of an item's texts, such as its question or its answer, or the
    whole text if it is shorter. Adds these columns:

    - ``n_words``, ``n_hit``: the document's total and matched word counts.
    - ``hit_spans``: the maximal runs of matched words, with offsets into the original text (code points, exclusive end).
    - ``item_ids``: the matched item ids, as sorted distinct strings. An item with a null id matches but is not listed.
    - ``contaminated``: whether at least one word, and at least ``percent`` percent of all words, matched.

    Null texts are treated as empty in both inputs. Duplicate documents are preserved. An empty benchmark matches nothing.

    The total size of the windows is computed before broadcasting. Up to ``automaton_bytes``, a single automaton is used
    and the corpus is not shuffled. A larger benchmark is split into shards of that size, with the same result. This
    costs one extra corpus scan per ``FINGERPRINTS_PER_PASS`` windows, rather than one per shard.
    """
    spark = docs.sparkSession
    texts = F.explode(F.array(*map(utf8, item_text_columns)))
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), texts.alias("data")
    )
    windows = stored(
        map_batches(
            items,
            partial(_generate_windows, window_words),
            "item string, window binary",
        ).distinct()
    )
    total_bytes = (
        windows.select(F.sum(F.length("window") + F.length(utf8("item")))).first()[0]
        or 0
    )
    num_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    join_key = row_key(id_column, text_column)
    null_hits = F.lit(None).cast(f"struct<{_HITS}>")

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard_windows = windows.filter(
            F.pmod(F.xxhash64("item", "window"), F.lit(num_shards)) == shard_id
        )
        return spark.sparkContext.broadcast(_WindowMatcher(shard_windows.toArrow()))

    def scan(shared: Broadcast, data: Column, earlier_hits: Column) -> Column:
        return make_batch_udf(spark, partial(_scan, shared), _HITS)(data, earlier_hits)

    def find_shard_hits(candidates: DataFrame, shard_id: int) -> DataFrame:
        matcher_broadcast = broadcast_shard(shard_id)
        scanned = candidates.select(
            "row", F.inline(F.array(scan(matcher_broadcast, F.col("data"), null_hits)))
        )
        hits = stored(scanned.filter(F.size("hit_spans") > 0))
        matcher_broadcast.destroy()
        return hits

    if num_shards == 1:
        scanned = with_struct_fields(
            docs, scan(broadcast_shard(0), utf8(text_column), null_hits)
        )
    else:
        candidates = filter_candidate_texts(
            docs.select(join_key.alias("row"), utf8(text_column).alias("data")), windows
        )
        hits = reduce(
            DataFrame.union,
            (
                find_shard_hits(candidates, shard_id)
                for shard_id in range(1, num_shards)
            ),
        )
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        ]
        joined, hits_column = left_join_as_struct(
            docs, join_key, stored(hits.groupBy("row").agg(*agg_exprs)), "row"
        )
        scanned = with_struct_fields(
            joined, scan(broadcast_shard(0), utf8(text_column), F.col(hits_column))
        ).drop(hits_column)

    n_hit = F.aggregate(
        "hit_spans", F.lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    return scanned.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def filter_candidate_texts(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the distinct rows whose UTF-8 ``data`` contains an n-gram with the same fingerprint as a ``window``.

    There are no false negatives, and false positives are rare.
    """
    spark = texts.sparkSession
    fingerprint_udf = make_batch_udf(
        spark, _window_fingerprints, "width int, fingerprint long"
    )
    fingerprints = stored(
        windows.select(F.inline(F.array(fingerprint_udf("window")))).distinct()
    )
    num_passes = max(1, math.ceil(fingerprints.count() / FINGERPRINTS_PER_PASS))

    def run_filter_pass(pass_index: int) -> DataFrame:
        pass_fingerprints = fingerprints.filter(
            F.pmod("fingerprint", F.lit(num_passes)) == pass_index
        ).toArrow()
        broadcast = spark.sparkContext.broadcast(
            [np.unique(column.to_numpy()) for column in pass_fingerprints.columns]
        )
        candidates = stored(
            texts.filter(
                make_batch_udf(
                    spark, partial(_has_fingerprint_match, broadcast), "boolean"
                )("data")
            )
        )
        broadcast.destroy()
        return candidates

    return stored(
        reduce(DataFrame.union, map(run_filter_pass, range(num_passes))).distinct()
    )


@dataclass(frozen=True)
class _WindowMatcher:
    table: pa.Table

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each window to its word count and item ids. Built once per Python worker."""
        items_by_window = defaultdict(list)
        for item, window in zip(
            self.table["item"].to_pylist(), self.table["window"].to_pylist()
        ):
            items_by_window[window].append(item)
        automaton = ahocorasick.Automaton()
        for window, item_ids in items_by_window.items():
            automaton.add_word(
                window.decode("latin-1"),
                (window.count(b" ") - 1, frozenset(item_ids) - {None}),
            )
        automaton.make_automaton()
        return automaton


def _words(data: bytes) -> list[bytes]:
    return data.translate(_NORMAL_BYTES).split()


def _join_and_pad(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that windows match only on word boundaries."""
    return b" " + b" ".join(words) + b" "


def _generate_windows(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for item, words in zip(
            batch["item"].to_pylist(), map(_words, batch["data"].to_pylist())
        ):
            starts = range(max(1, len(words) - width + 1) if words else 0)
            for offset in starts[::_WINDOWS_AT_ONCE]:
                windows = [
                    _join_and_pad(words[i : i + width])
                    for i in starts[offset : offset + _WINDOWS_AT_ONCE]
                ]
                yield [item] * len(windows), windows


def _prefix_hashes(words: Iterable[bytes]) -> np.ndarray:
    """Return prefix sums of the word hashes, starting at 0. ``sums[j] - sums[i]`` is the fingerprint of ``words[i:j]``."""
    return (
        np.fromiter(chain([0], map(xxh3_64_intdigest, words)), np.uint64)
        .cumsum()
        .view(np.int64)
    )


def _window_fingerprints(windows: pa.Array) -> Iterator[tuple[int, int]]:
    return (
        (len(words), int(_prefix_hashes(words)[-1]))
        for words in map(bytes.split, windows.to_pylist())
    )


def _has_fingerprint_match(shared: Broadcast, texts: pa.Array) -> pa.Array:
    widths, benchmark_hashes = shared.value
    words = list(map(_words, texts.to_pylist()))
    prefix_sums = _prefix_hashes(chain.from_iterable(words))
    text_ids = np.repeat(np.arange(len(words)), list(map(len, words)))
    has_match = np.zeros(len(words), bool)
    for width in widths:
        fingerprints = prefix_sums[width:] - prefix_sums[:-width]
        # Sort the lookups to improve CPU cache locality in the binary search.
        order = np.argsort(fingerprints)
        sorted_hashes = fingerprints[order]
        starts = order[
            benchmark_hashes.take(
                np.searchsorted(benchmark_hashes, sorted_hashes), mode="clip"
            )
            == sorted_hashes
        ]
        has_match[
            text_ids[starts[text_ids[starts] == text_ids[starts + width - 1]]]
        ] = True
    return pa.array(has_match)


def _scan(
    shared: Broadcast, texts: pa.Array, earlier_hits: pa.Array
) -> Iterator[tuple]:
    automaton = shared.value.automaton
    for data, prior_hits in zip(texts.to_pylist(), earlier_hits.to_pylist()):
        words = _words(data)
        normalised = _join_and_pad(words).decode("latin-1")
        runs = []
        item_id_sets = set()
        offset = 1
        words_read = 0
        for match_end, (width, item_ids) in (
            automaton.iter(normalised) if len(automaton) else ()
        ):
            words_read = words_read + normalised.count(" ", offset, match_end + 1)
            offset = match_end + 1
            runs.append((words_read - width, words_read))
            item_id_sets.add(item_ids)
        if prior_hits:
            runs += [
                (span["first_word"], span["first_word"] + span["n_words"])
                for span in prior_hits["hit_spans"]
            ]
            item_id_sets.add(frozenset(prior_hits["item_ids"]))
        yield len(words), (
            _to_original_offsets(data, _merge_runs(runs)) if runs else []
        ), sorted(frozenset().union(*item_id_sets))


def _merge_runs(runs: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, stop in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _to_original_offsets(
    data: bytes, runs: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Map word ranges to code point offsets in the original text by excluding UTF-8 continuation bytes from the count."""
    normalised = np.frombuffer(data.translate(_NORMAL_BYTES), np.uint8)
    boundaries = np.flatnonzero(
        np.diff(normalised != 0x20, prepend=False, append=False)
    )
    boundaries -= np.searchsorted(np.flatnonzero(normalised & 0xC0 == 0x80), boundaries)
    return [
        (int(boundaries[2 * start]), int(boundaries[2 * stop - 1]), start, stop - start)
        for start, stop in runs
    ]
