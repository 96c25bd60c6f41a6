"""Tests for invalid UTF-8, which Spark strings can contain. The test data is deliberately malformed."""

import pytest
from pyspark.sql import functions as F

from paxdesk.llm import decontamination, language, near_duplicates, pii, repeats, tokens
from tests.llm.corpus import table

INVALID_UTF8 = b"caf\xe9 au lait x@y.z \xff"


@pytest.fixture(scope="module")
def docs(spark):
    df = table(
        spark,
        [(1, INVALID_UTF8, "fr"), (2, INVALID_UTF8, "fr")],
        "doc_id long, text binary, lang string",
    )
    return df.withColumn("text", F.col("text").cast("string"))


def collect_column(df, name: str) -> list:
    return [row[0] for row in df.orderBy("doc_id").select(name).collect()]


def test_byte_level_operators_process_raw_bytes(spark, docs):
    benchmark = table(spark, [(1, "au lait")], "item_id long, text string")
    assert (
        collect_column(repeats.remove_repeats(docs), "kept_bytes") == [INVALID_UTF8] * 2
    )
    assert collect_column(near_duplicates.near_duplicate_groups(docs), "kept") == [
        True,
        False,
    ]
    assert collect_column(
        decontamination.find_contamination(docs, benchmark), "n_hit"
    ) == [2, 2]


def test_character_level_operators_use_replacement_character(docs):
    vocabulary = tokens.Vocabulary.read()
    decoded = tokens.decode(tokens.encode(docs, vocabulary), vocabulary)
    assert (
        collect_column(decoded, "decoded")
        == [INVALID_UTF8.decode(errors="replace").encode()] * 2
    )
    assert collect_column(
        language.identify_languages(docs, language.train_language_model(docs)),
        "lang_pred",
    ) == ["fr", "fr"]
    assert (
        collect_column(
            pii.detect_pii(docs, pii.train_span_classifier(docs)), "pii_spans.kind"
        )
        == [["email"]] * 2
    )
