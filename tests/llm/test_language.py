"""Test language identification against a per-character reference computation and on held-out data."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from paxdesk.llm import language, queries
from paxdesk.llm.tasks import mix64
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    create_documents_df,
    get_physical_plan,
    random_words,
    table,
    with_extra_columns,
)

SYLLABLES = {"aa": "ka lo mi tu", "bb": "sch erg ün zwo", "cc": "да нет ко ры"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, " ".join(random_words(rng, 40, SYLLABLES[lang])), lang)
        for lang in SYLLABLES
        for _ in range(5)
    ]
    rows += [
        (1, None, "no text"),
        (2, "123 ...", "no letter"),
        (3, "unlabelled", None),
        rows[0],
    ]
    return language.train_language_model(
        with_extra_columns(table(spark, rows, LABELLED_SCHEMA), "trigram", "n")
    )


def test_profile_is_weighted_sum_of_rotated_letter_vector_products():
    def encode_letter(char: str, rotation: int) -> np.ndarray:
        hashes = mix64(np.uint64(ord(char) << 32) | np.arange(1, 5, dtype=np.uint64))
        return np.roll(
            1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int), 64 * rotation
        )

    normalized = "\0abab\0\0é\0abab\0"
    counts = Counter(
        normalized[i : i + 3]
        for i in range(len(normalized) - 2)
        if normalized[i + 1] != "\0"
    )
    expected = sum(
        round(4 * n**0.5)
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), n in counts.items()
    )
    assert np.array_equal(
        language.build_profiles(
            [language.trigram_counts("ABab, É1abab".encode())], 256
        )[0],
        expected,
    )


def test_chunking_preserves_trigram_counts(monkeypatch):
    text = " ".join(random_words(random.Random(2), 200)).encode()
    expected = language.trigram_counts(text)
    monkeypatch.setattr(language, "_PIECE_CHARS", 7)
    assert all(map(np.array_equal, expected, language.trigram_counts(text)))


def test_edge_cases(spark, model):
    long_text = "kalo mitu " * 20 + " ".join(
        random_words(random.Random(3), 100_000, SYLLABLES["bb"])
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 $$ 😀"),
        *[(3, "KALO mitu")] * 2,
        (4, long_text),
        (None, "нетко дары"),
    ]
    result_df = language.identify_languages(
        with_extra_columns(table(spark, rows), "score"), model
    )
    actual = collect_sorted_by_id(result_df)
    assert [row["lang_pred"] for row in actual] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
        "cc",
    ]
    assert [row["score"] for row in actual[:3]] == [0, 0, 0] and actual[3] == actual[4]
    assert all(
        model.chance_score < row["score"] <= 1 and keeps_extras(row)
        for row in actual[3:]
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_unknown_script_scores_below_chance_threshold(spark, model):
    (actual,) = collect_sorted_by_id(
        language.identify_languages(
            create_documents_df(spark, ["αβγδ εζηθ ικλμ"]), model
        )
    )
    assert actual["score"] < model.chance_score


def test_predictions_are_independent_of_prototype_block_size(spark, model, monkeypatch):
    docs = create_documents_df(spark, [None, "kalo", "zwoerg", "корыда", "kalo zwoerg"])
    expected = collect_sorted_by_id(language.identify_languages(docs, model))
    monkeypatch.setattr(language, "PROTOTYPE_BLOCK_BYTES", 8 * model.dimensions)
    assert collect_sorted_by_id(language.identify_languages(docs, model)) == expected


def test_breaks_ties_alphabetically_by_language(spark):
    docs = table(
        spark, [(0, "same words", "zz"), (1, "same words", "mm")], LABELLED_SCHEMA
    )
    actual = collect_sorted_by_id(
        language.identify_languages(docs, language.train_language_model(docs))
    )
    assert [(row["lang_pred"], row["score"]) for row in actual] == [
        ("mm", pytest.approx(1))
    ] * 2


def test_empty_inputs(spark, model):
    empty_model = language.train_language_model(table(spark, [], LABELLED_SCHEMA))
    (actual,) = collect_sorted_by_id(
        language.identify_languages(create_documents_df(spark, ["words"]), empty_model)
    )
    assert (actual["lang_pred"], actual["score"]) == ("und", 0)
    assert language.identify_languages(table(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_data):
    ground_truth = collect_sorted_by_id(
        queries.corpus_table(spark, medium_data, "documents")
    )
    predictions = collect_sorted_by_id(queries.document_languages(spark, medium_data))
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in ground_truth
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(predictions, ground_truth)
                if row["held_out"]
            ]
        )
        >= 0.97
    )
