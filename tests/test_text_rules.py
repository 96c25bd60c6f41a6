"""Tests for text cleaning, clause splitting, sentiment, routing and priority rules, using synthetic reviews."""

import time
from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from paxdesk.functions.clauses import clauses
from paxdesk.functions.cleaning import clean_text, survives_cleaning
from paxdesk.functions.terms import words_and_pairs
from paxdesk.lexicon import AIRLINE_LEXICON
from paxdesk.operators import triage
from paxdesk.operators.cleaning import clean_reviews
from paxdesk.operators.shaping import explode_counted
from paxdesk.sources.tables import local_table
from tests.awkward_data import START, write_tables
from tests.comparing import assert_same_rows, run_queries, run_reference_sql


def create_texts_df(spark, texts):
    return local_table(spark, [(text,) for text in texts], "text string")


def evaluate_on_texts(spark, column_fn, texts) -> dict:
    return dict(
        create_texts_df(spark, texts).select("text", column_fn(F.col("text"))).collect()
    )


def test_cleaning(spark):
    expected = {
        "@Nordwing Bags &amp; seats: GONE!": "bags and seats gone!",
        "&amp;lt;3 &gt;": "and lt 3",
        "see https://example.test/x&amp;y or www.example.test": "see and y or",
        "HTTP://EXAMPLE.TEST": "http example.test",
        "café\u00a0#tag 🙂 it's\n\tfine": "caf tag it's fine",
        "@désk": "sk",
        "@only": "",
    }
    assert evaluate_on_texts(spark, clean_text, expected) == expected


def test_fast_length_filter_matches_full_cleaning(spark):
    texts = [
        " abc ",
        " ab ",
        "x @abc y",
        " www.abc ",
        "a b",
        "@a @bcd ",
        " &lt; ",
        "&amp;",
        " ééé ",
    ]
    cleaned = evaluate_on_texts(spark, clean_text, texts)
    assert evaluate_on_texts(spark, survives_cleaning, texts) == {
        text: len(cleaned[text]) > 2 for text in texts
    }


def test_optional_columns_may_be_absent(spark):
    schema = (
        "text string, airline string, airline_sentiment string, negativereason string"
    )
    row = clean_reviews(
        local_table(spark, [("Fine trip", None, "POSITIVE", None)], schema)
    ).first()
    assert row.asDict() == {
        "airline_clean": "Unknown",
        "clean_text": "fine trip",
        "text": "Fine trip",
        "airline_sentiment": "POSITIVE",
        "label": 2,
        "negativereason_clean": "Not Specified / Non-Negative",
        "char_count": 9,
        "word_count": 2,
    }


def test_clause_splitting(spark):
    expected = {
        "part one ; part two. part three\n\npart four": [
            "part one",
            "part two",
            "part three",
            "part four",
        ],
        "late again, BUT kind crew": ["late again", "kind crew"],
        "screen dead, button stuck": ["screen dead", "ton stuck"],
        "tea and cake, no coffee": ["tea and cake, no coffee"],
        "long wait\u00a0however\u00a0nice seat\u00a0": ["long wait", "nice seat"],
        ". @desk thanks to @crew_7 today": ["desk thanks to  today"],
        "  ok; no  ": ["ok; no"],
        " \n ": [""],
    }
    assert evaluate_on_texts(spark, clauses, expected) == expected


@pytest.mark.parametrize(
    ("review", "expected"),
    [
        (
            "@nordwing Our flight was delayed by two hours and they lost our baggage, but the cabin crew was kind!",
            [
                (
                    "nordwing Our flight was delayed by two hours",
                    "negative",
                    0.85,
                    "Flight Operations",
                    0.82,
                    "MEDIUM",
                ),
                (
                    "lost our baggage",
                    "negative",
                    0.85,
                    "Baggage Services",
                    0.95,
                    "MEDIUM",
                ),
                (
                    "the cabin crew was kind!",
                    "positive",
                    0.85,
                    "In-flight Services",
                    0.82,
                    "LOW",
                ),
            ],
        ),
        (
            "Terrible day, flight cancelled, no refund",
            [
                (
                    "Terrible day, flight cancelled, no refund",
                    "negative",
                    0.95,
                    "Reservations & Ticketing",
                    0.94,
                    "HIGH",
                )
            ],
        ),
        (
            "a delay of 15 hours; rude people; great but broken; lost_and_found",
            [
                (
                    "a delay of 15 hours",
                    "negative",
                    0.85,
                    "Customer Experience",
                    0.65,
                    "URGENT",
                ),
                ("rude people", "negative", 0.85, "Customer Experience", 0.82, "HIGH"),
                ("broken", "negative", 0.85, "Customer Experience", 0.65, "MEDIUM"),
                ("lost_and_found", "neutral", 0.7, "Customer Experience", 0.65, "LOW"),
            ],
        ),
        (
            "worst in-flight wifi, hate it, it sucks. good check-in, one error",
            [
                (
                    "worst in-flight wifi, hate it, it sucks",
                    "negative",
                    0.98,
                    "In-flight Services",
                    0.94,
                    "MEDIUM",
                ),
                (
                    "good check-in, one error",
                    "neutral",
                    0.7,
                    "Digital Support",
                    0.82,
                    "LOW",
                ),
            ],
        ),
    ],
)
def test_triage(spark, review, expected):
    cols = (
        "issue_description",
        "sentiment",
        "sentiment_confidence",
        "department",
        "department_confidence",
        "priority",
    )
    issues_df = (
        triage.find_issues(create_texts_df(spark, [review]))
        .orderBy("clause_idx")
        .select(*cols)
    )
    assert [tuple(row) for row in issues_df.collect()] == expected


def test_cleaning_and_clause_splitting_match_reference_sql_on_random_strings(
    spark, tmp_path
):
    rng = Random(5)
    parts = [
        *" \n\t;,.@-\u00a0\x0b\x85é𝒜🙂_",
        " ",
        " ",
        ". ",
        "but",
        "And",
        "yet",
        "the",
        "they",
        "While",
        "plenty",
    ]
    parts += ["&amp;", "&lt;", "http://", "www.", "w"]
    texts = list(
        enumerate(
            "".join(rng.choices(parts, k=rng.randrange(3, 25))) for _ in range(5_000)
        )
    )
    tables = {
        "triage_requests": [
            (request_id, text, None, None, START, START) for request_id, text in texts
        ],
        "raw_reviews": [
            (tweet_id, None, "neutral", None, None, text, None)
            for tweet_id, text in texts
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    for name, future in run_queries(
        spark, ["split_clauses", "clean_reviews"], data_dir
    ).items():
        assert_same_rows(future.result(), run_reference_sql(name, data_dir))


def test_triage_with_custom_lexicon(spark):
    lexicon = replace(
        AIRLINE_LEXICON,
        negative_words=["cold"],
        anchor_words={"Kitchen": ["soup"], "Front Desk": ["key-card"]},
        default_department="Front Desk",
        urgent_phrases=(),
        operational_departments=["Kitchen"],
        serious_phrases=["(again)"],
    )
    issues_df = triage.find_issues(
        create_texts_df(spark, ["cold soup (again); cold hotel room"]), lexicon
    )
    assert [
        tuple(row) for row in issues_df.select("department", "priority").collect()
    ] == [
        ("Kitchen", "HIGH"),
        ("Front Desk", "MEDIUM"),
    ]


def test_unigram_and_bigram_counts(spark):
    expected = {
        "": {},
        "a": {},
        "solo": {"solo": 1},
        "no, i no go no go": {"no": 3, "go": 2, "no no": 1, "no go": 2, "go no": 1},
    }
    counts = explode_counted(
        create_texts_df(spark, expected), words_and_pairs(F.col("text")), "term", "n"
    ).collect()
    assert {
        text: {row.term: row.n for row in counts if row.text == text}
        for text in expected
    } == expected


def test_long_texts_are_processed_in_linear_time_without_truncation(spark):
    texts = [
        "nothing here" + " " * 300_000 + "lost luggage",
        "all is well; " * 30_000 + "lost luggage",
    ]
    start_time = time.perf_counter()
    issues = (
        triage.find_issues(create_texts_df(spark, texts).repartition(2))
        .select("priority")
        .collect()
    )
    assert Counter(row.priority for row in issues) == {"LOW": 30_000, "HIGH": 2}
    assert time.perf_counter() - start_time < 60
