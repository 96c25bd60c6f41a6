"""Corpus pipeline tests: per stage on synthetic documents, and end to end."""

import random

import numpy as np

import corpus_pipeline
from paxdesk.llm.frames import stored
from paxdesk.llm.queries import corpus_table
from paxdesk.llm.tokens import Vocabulary
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    random_words,
    table,
    with_extra_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OPERATOR_COLUMNS = (
    "score",
    "lang_pred",
    "contaminated",
    "n_words",
    "pii_spans",
    "document",
    "n_tokens",
)


def test_each_stage_transforms_documents_and_preserves_other_columns(spark, tmp_path):
    rng = random.Random(1)
    clean_text, contaminated_prefix, pii_prefix, question, long_text = (
        " ".join(random_words(rng, n)) for n in (80, 80, 80, 20, 50_000)
    )
    table(spark, [(1, question)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    # The email address is synthetic.
    texts = [
        clean_text,
        None,
        "",
        "1234 !!",
        clean_text.upper().replace("Ú", "ú").replace("SS", "ß"),
        clean_text + " kalo",
    ]
    texts += [
        f"{contaminated_prefix} {question}",
        f"{pii_prefix} kalo@example.org",
        long_text,
    ]
    rows = [
        (doc_id, text, "xx", "web", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (9, "αβγδ εζηθ ικλμ", None, "web", 14),
        (None, "kalo mitú rensha", None, None, None),
    ]
    docs = with_extra_columns(table(spark, rows, DOCUMENTS_SCHEMA), *OPERATOR_COLUMNS)
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        actual = collect_sorted_by_id(docs)
        doc_ids_by_stage.append([row["doc_id"] for row in actual])
        assert docs.dtypes == input_dtypes
        assert all(
            keeps_extras(row) and {row[name] for name in OPERATOR_COLUMNS} == {"extra"}
            for row in actual
        )
    assert doc_ids_by_stage == [
        [0, 0, 4, 5, 6, 7, 8, None],
        [0, 6, 7, 8, None],
        [0, 7, 8, None],
        [0, 7, 8, None],
    ]

    expected_texts = [
        clean_text,
        f"{pii_prefix} <EMAIL>",
        long_text,
        "kalo mitú rensha",
    ]
    assert [(row["text"], row["lang"]) for row in actual] == [
        (text, "xx") for text in expected_texts
    ]
    assert [row["n_chars"] for row in actual] == [*map(len, expected_texts[:3]), None]
    tokenized = collect_sorted_by_id(
        corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    )
    tokenizer = Vocabulary.read().tokenizer
    assert [
        tokenizer.decode(np.array(row["token_ids"])).decode() for row in tokenized
    ] == expected_texts


def test_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_end_to_end_on_sample_documents(spark, small_data):
    actual = collect_sorted_by_id(corpus_pipeline.run(spark, small_data))
    input_df = corpus_table(spark, small_data, "documents")
    assert (
        0.7 * input_df.count()
        < len(actual)
        < input_df.select("text").distinct().count()
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in actual
    )
