"""Tests for PII detection against reference regexes and known spans. All names, numbers and keys are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxdesk.llm import pii, queries
from paxdesk.llm.frames import stored
from paxdesk.llm.pii_labelers import KINDS, extract_numbers
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    create_documents_df,
    get_physical_plan,
    table,
    with_extra_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"

# Synthetic sentences mapped to the expected (kind, text) span, or None if they contain no PII.
PII_CASES = {
    "Please contact Mary Johnson today.": ("name", "Mary Johnson"),
    "Dear Mr. Peter Quillfeather, welcome.": ("name", "Peter Quillfeather"),
    "Call me at (415) 555-0134 tonight.": ("local_phone", "(415) 555-0134"),
    "Her SSN is 219-09-9999.": ("national_id", "219-09-9999"),
    "He was born on 1984-03-07 in town.": ("birth_date", "1984-03-07"),
    "She lives at 12 Larkspur Lane now.": ("address", "12 Larkspur Lane"),
    "set password=made0up1for2test here": ("secret", "made0up1for2test"),
    "Under the General Public License, version 3.": None,
    "of Of Of Erin Erin and so on": None,
    "The release 2024-03-07 fixes commit 9f8e7d6c5b4a3f2e.": None,
    "Your order 123-456-7890 is on its way.": None,
    "We crossed the Rocky Mountains in May.": None,
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_and_mask_pii(docs) -> list[dict]:
    detected_df = pii.detect_pii(docs, pii.train_span_classifier(docs))
    return collect_sorted_by_id(
        detected_df.withColumn("masked", pii.masked(F.col("text"), F.col("pii_spans")))
    )


def test_base_spans_and_masking_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    parts = [
        *"@@..  --+_()\né😀",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        ".4",
        "+49 30",
        "12345",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        f"{CARD_NUMBER} 1.2.3.4",
        "é😀" * 1500 + " x@y.z " + "é" * 2100 + "1.2.3.4!",
    ]
    for row in detect_and_mask_pii(create_documents_df(spark, texts)):
        assert [
            (s["kind"], s["start"], s["end"]) for s in row["pii_spans"] if s["base"]
        ] == find_reference_spans(row["text"])
        expected, offset = "", 0
        for span in sorted(
            row["pii_spans"], key=lambda s: (s["start"], -s["end"], s["kind"])
        ):
            if span["start"] >= offset:
                expected += (
                    f"{row['text'][offset : span['start']]}<{span['kind'].upper()}>"
                )
            offset = max(offset, span["end"])
        assert row["masked"] == expected + row["text"][offset:]


def test_classifier_detects_known_pii_without_false_positives(spark):
    for row in detect_and_mask_pii(create_documents_df(spark, list(PII_CASES))):
        actual = [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["pii_spans"]
        ]
        assert actual == list(filter(None, [PII_CASES[row["text"]]]))


def test_hints_prefilter_pii_kinds_per_text(spark):
    expected_kinds = {
        None: [],
        "": [],
        "Version 2.0 came out in March, 3 years after 2019.": [],
        "from 10.0.0.1 today": ["ip"],
        "born 1984-03-07": ["birth_date"],
        "key madeupkey1": ["secret"],
        "at 12 Larkspur Lane": ["address", "name"],
    }
    text = F.col("text")
    hinted_kinds = F.array_compact(
        F.array(
            *(
                F.when(kind.hint(text, extract_numbers(text)), kind.name)
                for kind in KINDS
            )
        )
    )
    actual = collect_sorted_by_id(
        create_documents_df(spark, list(expected_kinds)).withColumn(
            "kinds", hinted_kinds
        )
    )
    assert {row["text"]: row["kinds"] for row in actual} == expected_kinds


def test_hints_do_not_drop_candidates(spark, monkeypatch):
    rng = random.Random(2)
    parts = [
        *"   .-_/+()\né😀",
        "7",
        "abcdefgh",
        "AKIA",
        "Élise",
        " Larkspur Lane",
        " and then a few more words ",
    ]
    parts += [
        "x@y.z",
        "1.2.3.4",
        CARD_NUMBER,
        "+4(9)30",
        "(415)555-0134",
        "219-09-9999",
        "1984-03-07",
        "7/3/1984",
    ]
    docs = create_documents_df(
        spark,
        [
            None,
            "",
            *("".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(3000)),
        ],
    )
    hinted_rows = collect_sorted_by_id(
        docs.withColumn("found", pii.candidates(F.col("text")))
    )
    monkeypatch.setattr(
        pii,
        "KINDS",
        [replace(kind, hint=lambda text, numbers: F.lit(True)) for kind in KINDS],
    )
    assert hinted_rows == collect_sorted_by_id(
        docs.withColumn("found", pii.candidates(F.col("text")))
    )
    assert {
        candidate["kind"] for row in hinted_rows for candidate in row["found"]
    } == set(range(len(KINDS)))


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((40_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((40_000, 4)) < 0.7
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, pii_probabilities = pii.estimate_reliabilities(
        np.ones((len(patterns), 1)), patterns, counts
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.015)
    is_pii = true_labels[:, 0] > 0
    assert np.mean((pii_probabilities[pattern_indices] > 0.5) == is_pii) > np.mean(
        (votes.sum(axis=1) > 0) == is_pii
    )


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    long_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 50_000,
        "+1" + "(" * 200_000,
    ]
    rows = [
        *enumerate([None, "", *long_texts, "x@y.z " * 5_000]),
        (9, CARD_NUMBER),
        (9, CARD_NUMBER),
        (None, "1.2.3.4"),
    ]
    actual = detect_and_mask_pii(
        with_extra_columns(table(spark, rows), "pii_spans", "kind", "votes")
    )
    assert [len(row["pii_spans"]) for row in actual] == [
        0,
        0,
        0,
        0,
        0,
        1,
        0,
        5_000,
        1,
        1,
        1,
    ]
    assert [actual[i]["masked"] for i in (0, 1, 5, 7, 8)] == [
        None,
        "",
        "<EMAIL>",
        "<EMAIL> " * 5_000,
        "<CARD>",
    ]
    assert all(map(keeps_extras, actual))


def test_empty_training_set_yields_only_base_spans_without_udfs_or_shuffles(spark):
    classifier = pii.train_span_classifier(table(spark, []))
    assert pii.detect_pii(table(spark, []), classifier).isEmpty()
    detected_df = pii.detect_pii(
        create_documents_df(spark, ["Mary Johnson, x@y.z"]), classifier
    )
    assert [
        span["kind"] for span in collect_sorted_by_id(detected_df)[0]["pii_spans"]
    ] == ["email"]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(detected_df))


def test_precomputed_candidates_yield_same_classifier_and_spans_as_raw_text(spark):
    docs = table(
        spark,
        [
            *enumerate([None, "", *PII_CASES]),
            (99, CARD_NUMBER),
            (99, CARD_NUMBER),
            (None, "1.2.3.4"),
        ],
    )
    candidates_df = stored(
        docs.select("doc_id", pii.candidates(F.col("text")).alias("found"))
    )
    classifier = pii.train_span_classifier(docs)
    assert (
        pii.train_span_classifier(candidates_df, candidates_column="found")
        == classifier
    )
    detected_df = pii.detect_pii(
        candidates_df, classifier, candidates_column="found"
    ).drop("found")
    assert collect_sorted_by_id(detected_df) == collect_sorted_by_id(
        pii.detect_pii(docs, classifier).drop("text")
    )


def test_query_does_not_rescan_text_after_training(spark, small_data):
    spans_df = queries.personal_data_spans(spark, small_data)
    assert not re.search("text#|regexp_extract_all", get_physical_plan(spans_df))


def test_query_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.personal_data_spans(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_on_sample_documents(spark, medium_data):
    docs = collect_sorted_by_id(queries.corpus_table(spark, medium_data, "documents"))
    for row, doc in zip(
        collect_sorted_by_id(queries.personal_data_spans(spark, medium_data)),
        docs,
        strict=True,
    ):
        spans = find_reference_spans(doc["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        secrets = re.finditer(
            r'(?<=password=)\w+|(?<=token = ")\w+|AKIA\w{16}', doc["text"]
        )
        assert row == {
            "doc_id": doc["doc_id"],
            **{
                f"n_{kind}": sum(span[0] == kind for span in spans)
                for kind in ("email", "ip", "card", "phone")
            },
            "base_sha256": hashlib.sha256(
                ",".join(formatted_spans).encode()
            ).hexdigest(),
            "spans": ",".join(
                formatted_spans
                + [f"secret:{match.start()}:{match.end()}" for match in secrets]
            ),
        }
