"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paxdesk.llm import queries, suffixes
from paxdesk.llm.repeats import remove_repeats
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    create_documents_df,
    random_words,
    table,
    with_extra_columns,
)

BINARY_TEXTS = st.text("ab\0", max_size=120).map(str.encode)


def remove_repeats_brute_force(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                removed_mask[offset : offset + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append((spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()))
    return results


def assert_matches_brute_force(actual: list[dict], window: int) -> None:
    expected = remove_repeats_brute_force([row["text"] for row in actual], window)
    assert [(row["removed_spans"], row["kept_bytes"]) for row in actual] == expected


@settings(deadline=None)
@given(BINARY_TEXTS, st.integers(1, 40))
def test_bucket_pointers_order_suffixes_lexicographically(data, depth):
    pointers = suffixes.bucket_pointers(data, depth)
    starts = range(len(data) - depth + 1)
    sorted_starts = sorted(starts, key=lambda offset: data[offset : offset + depth])
    for a, b in zip(sorted_starts, sorted_starts[1:]):
        assert np.sign(pointers[b] - pointers[a]) == (
            data[a : a + depth] != data[b : b + depth]
        )


@settings(deadline=None)
@given(BINARY_TEXTS, st.integers(1, 60))
def test_each_window_is_assigned_once_and_duplicates_share_a_bucket(data, window):
    assigned_offsets, bucket_by_window = [], {}
    for columns in suffixes.split_fragments(data, window):
        for bucket, _, start, length, _, copies in zip(*columns):
            for offset in range(start, start + copies * (length - window + 1)):
                assigned_offsets.append(offset)
                assert (
                    bucket_by_window.setdefault(data[offset : offset + window], bucket)
                    == bucket
                )
    assert assigned_offsets == list(range(len(data) - window + 1))


def test_handles_edge_case_rows_and_boundary_lengths(spark):
    rng = random.Random(1)

    def random_text(num_words: int) -> str:
        return " ".join(random_words(rng, num_words))

    def random_letters(count: int) -> str:
        return "".join(rng.choices("bcdfgh", k=count))

    at_threshold = random_letters(200)
    below_threshold = random_letters(199)
    split_text = random_letters(300)
    duplicate_text = random_text(80)
    passage = random_text(60)
    texts = [
        None,
        "",
        "short",
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text[:150],
    ]
    texts += [
        split_text[150:],
        split_text,
        "x" * 200,
        "y" * 201,
        "é" * 5000 + "!",
        random_text(40_000) + passage,
        passage + random_text(9),
    ]
    rows = [
        *enumerate(texts),
        (20, duplicate_text),
        (20, duplicate_text),
        (21, random_text(50)),
        (21, passage),
        (None, random_text(50) + passage),
    ]
    actual = collect_sorted_by_id(
        remove_repeats(with_extra_columns(table(spark, rows), "kept_bytes", "spans"))
    )
    assert len(actual) == len(rows) and all(map(keeps_extras, actual))
    assert [actual[i]["kept_bytes"] for i in (0, 3, 10, 11, 12)] == [
        b"",
        b"12",
        b"x" * 200,
        b"",
        b"!",
    ]
    assert_matches_brute_force(actual, 200)


@pytest.mark.parametrize(
    "window, bucket_bytes", [(12, 1 << 20), (24, 100), (200, 2_000)]
)
def test_removes_frequent_passage_with_and_without_bucket_splitting(
    spark, window, bucket_bytes
):
    rng = random.Random(window)

    def random_padding(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, max_length)))

    passage = "".join(rng.choices("abc", k=window * 3 // 2))
    texts = [
        random_padding(window)
        + passage[rng.randint(0, window) :]
        + random_padding(2 * window)
        for _ in range(120)
    ]
    deduplicated_df = remove_repeats(
        create_documents_df(spark, texts), min_bytes=window, bucket_bytes=bucket_bytes
    )
    assert_matches_brute_force(collect_sorted_by_id(deduplicated_df), window)


def test_handles_empty_input(spark):
    assert remove_repeats(table(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_documents(spark, small_data):
    docs = collect_sorted_by_id(queries.corpus_table(spark, small_data, "documents"))
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_removed": len(doc["text"].encode()) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc, (spans, kept_bytes) in zip(
            docs, remove_repeats_brute_force([doc["text"] for doc in docs], 200)
        )
    ]
    assert (
        collect_sorted_by_id(queries.repeated_passages(spark, small_data)) == expected
    )
