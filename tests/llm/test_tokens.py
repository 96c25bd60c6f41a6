"""Tests for tokenizer parity with tiktoken, round trips, incremental edits and token count statistics."""

import hashlib
import math
import random
import sys
from fractions import Fraction

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paxdesk.llm import queries, token_counts, tokens
from paxdesk.llm.prefix_bpe import SPLIT_PATTERN, PrefixTable, Tokenizer
from tests.comparing import records
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    create_documents_df,
    get_physical_plan,
    random_words,
    table,
    with_extra_columns,
)

VOCABULARY = tokens.Vocabulary.read()
TOKENIZER = VOCABULARY.tokenizer
TEXT_FRAGMENTS = [
    *"  \n\n\t\r\0\x1c\x85\xa0\u1680\u2003\u3000a1é日😀.!",
    "'s",
    "'ll",
    "the",
    "ing",
    " the",
    "aaaa",
    "²",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


encode_with_tiktoken = build_tiktoken_encoder(TOKENIZER.ranks)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    encoded = TOKENIZER.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        encode_with_tiktoken(text) for text in texts
    ]
    assert [TOKENIZER.decode(ids).decode() for ids in encoded] == texts


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.text("abc", max_size=40),
)
def test_encoding_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    extra_tokens, text
):
    entries = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in extra_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(entries)}
    assert Tokenizer(ranks).encode([text.encode()])[
        0
    ].tolist() == build_tiktoken_encoder(ranks)(text)


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points():
    # A character's first byte merges with the preceding letter, digit or symbol only if both are in the same pre-token.
    entries = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(entries)}
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = "".join(f"a{char}\n1{char}\n!{char}\n" for char in assigned_chars)
    assert np.array_equal(
        Tokenizer(ranks).encode([text.encode()])[0], build_tiktoken_encoder(ranks)(text)
    )


def test_prefix_table_encodes_every_prefix_after_updates():
    prefix_table = PrefixTable(TOKENIZER)
    for word in (
        "internationalisation",
        "internationalisations",
        "interminableness",
        "aaaaaaaaaaa",
    ):
        prefix_table.move_to(word.encode())
        assert all(
            prefix_table.ids(length) == encode_with_tiktoken(word[:length])
            for length in range(len(word) + 1)
        )


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencoding(prefix, old, new, suffix):
    (ids,) = TOKENIZER.encode([(prefix + old + suffix).encode()])
    assert TOKENIZER.edit(
        ids, len(prefix), len(prefix + old), new
    ).tolist() == encode_with_tiktoken(prefix + new + suffix)


def chained(docs, vocabulary):
    return tokens.decode(tokens.encode(docs, vocabulary), vocabulary)


@pytest.mark.parametrize("there_and_back", [chained, tokens.round_trip])
def test_edge_case_rows_round_trip_without_shuffle(spark, there_and_back):
    long_texts = [
        " ".join(random_words(random.Random(1), 100_000)),
        "ab" * 10_000,
        " " * 5_000 + "x",
    ]
    rows = [
        *enumerate([None, "", "<|endoftext|>", *long_texts]),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    docs = with_extra_columns(table(spark, rows), "n_tokens", "decoded")
    decoded_df = there_and_back(docs, VOCABULARY)
    for row, (_, text) in zip(collect_sorted_by_id(decoded_df), rows, strict=True):
        assert row["token_ids"] == encode_with_tiktoken(text or "") and row[
            "n_tokens"
        ] == len(row["token_ids"])
        assert row["decoded"] == (text or "").encode() and keeps_extras(row)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_invalid_token_ids_decode_to_null(spark):
    token_ids_df = table(
        spark,
        list(enumerate([None, [None], [-1], [10**6], [], [64]])),
        "doc_id long, token_ids array<int>",
    )
    assert [
        row["decoded"]
        for row in collect_sorted_by_id(tokens.decode(token_ids_df, VOCABULARY))
    ] == [None] * 4 + [b"", b"a"]


def test_append_and_edit_update_token_ids_column(spark):
    encoded_df = tokens.encode(
        create_documents_df(spark, [None, "über the inter"]), VOCABULARY
    )
    edited_df = tokens.edit(
        tokens.append(encoded_df, VOCABULARY, F.lit("net")),
        VOCABULARY,
        F.lit(1),
        F.lit(2),
        F.lit(None),
    )
    assert [row["token_ids"] for row in collect_sorted_by_id(edited_df)] == [
        encode_with_tiktoken("nt"),
        encode_with_tiktoken("üer the internet"),
    ]


def test_handles_empty_input(spark):
    assert (
        chained(table(spark, []), VOCABULARY).isEmpty()
        and tokens.round_trip(table(spark, []), VOCABULARY).isEmpty()
    )
    histogram = token_counts.token_histogram(table(spark, []), VOCABULARY)
    assert token_counts.truncated_totals(histogram, [8]).isEmpty()
    assert token_counts.length_quantiles(histogram, [0.5]).isEmpty()


def assert_histogram_matches(histogram, lengths: list[int]) -> None:
    distinct_lengths = sorted(set(lengths))
    assert sorted(records(histogram), key=lambda row: row["n_tokens"]) == [
        {
            "n_tokens": limit,
            "n_docs": lengths.count(limit),
            "docs_at_least": sum(n >= limit for n in lengths),
            "tokens_at_least": sum(n for n in lengths if n >= limit),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
            "first_limit": previous_limit + 1,
            "quantile": sum(n <= limit for n in lengths) / len(lengths),
            "truncated_tokens": sum(min(n, limit) for n in lengths),
        }
        for previous_limit, limit in zip([-1, *distinct_lengths], distinct_lengths)
    ]


def test_histogram_yields_exact_truncated_totals_and_quantiles(spark):
    band_size = token_counts.BAND_LENGTHS
    lengths = [0, 0, 3, 3, 3, 7, band_size - 1, band_size, band_size + 5, 9 * band_size]
    histogram = token_counts.length_histogram(
        table(spark, [(None,), *zip(lengths[1:])], "n_tokens long")
    )
    assert_histogram_matches(histogram, lengths)

    limits = [*range(10), band_size - 1, band_size, 3 * band_size, 9 * band_size, 10**9]
    assert sorted(
        map(tuple, token_counts.truncated_totals(histogram, limits).collect())
    ) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )
        for limit in limits
        for retained_tokens in [sum(min(n, limit) for n in lengths)]
    ]
    quantiles = [0, 0.2, 0.21, 0.3, 0.5, 0.7, 0.99, 1]
    expected = [
        (quantile, lengths[max(1, math.ceil(Fraction(str(quantile)) * 10)) - 1])
        for quantile in quantiles
    ]
    assert (
        sorted(
            map(tuple, token_counts.length_quantiles(histogram, quantiles).collect())
        )
        == expected
    )


def test_histogram_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "two words"),
        (2, "two words"),
        (None, " word" * 70_000),
    ]
    histogram = token_counts.token_histogram(
        with_extra_columns(table(spark, rows), "n_tokens", "n_docs"), VOCABULARY
    )
    assert_histogram_matches(histogram, [0, 0, 2, 2, 70_000])


def test_queries_match_tiktoken_on_sample_documents(spark, small_data):
    docs = collect_sorted_by_id(queries.corpus_table(spark, small_data, "documents"))
    encoded = [np.array(encode_with_tiktoken(doc["text"]), "<u4") for doc in docs]
    assert collect_sorted_by_id(queries.token_round_trip(spark, small_data)) == [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        for doc, ids in zip(docs, encoded)
    ]
    assert_histogram_matches(
        queries.token_length_histogram(spark, small_data), [len(ids) for ids in encoded]
    )
