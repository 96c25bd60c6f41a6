"""Test benchmark contamination detection against hand-computed cases and a brute-force search."""

import random
import re

import pytest

from paxdesk.llm import decontamination
from paxdesk.llm.decontamination import (
    AUTOMATON_BYTES,
    find_contamination,
    filter_candidate_texts,
)
from paxdesk.llm.frames import utf8
from paxdesk.llm.queries import corpus_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    create_documents_df,
    get_physical_plan,
    table,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)


def test_span_offsets_refer_to_original_text(spark):
    passage = "TWO, three--four_five\nsix seven eight nine ten eleven twelve (thirteen) Fourteen"
    text = f"😀 é; {passage}! Then: Café  OLÉ? Café   olé."
    items = table(
        spark,
        [(10, QUESTION, None), (9, None, "café olé")],
        "item_id long, question string, answer string",
    )
    result_df = find_contamination(
        create_documents_df(spark, [text]),
        items,
        item_text_columns=["question", "answer"],
    )
    (actual,) = collect_sorted_by_id(result_df)
    assert [text[span["start"] : span["end"]] for span in actual["hit_spans"]] == [
        passage,
        "Café   olé",
    ]
    assert (actual["n_words"], actual["n_hit"], actual["item_ids"]) == (
        20,
        15,
        ["10", "9"],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_edge_cases_and_contamination_threshold(spark):
    items = table(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, None),
            (3, "?!"),
            (4, "yes"),
            (None, "no id"),
        ],
        ITEMS_SCHEMA,
    )
    twelve_words = " ".join(QUESTION.split()[:12])
    texts = [
        None,
        "",
        twelve_words,
        "eyes yesterday",
        "yes" + " x" * 19,
        "yes" + " x" * 20,
        "x " * 300_000 + QUESTION,
    ]
    rows = [*enumerate(texts), (8, "yes yes"), (8, "yes yes"), (None, "No ID")]
    actual = collect_sorted_by_id(
        find_contamination(
            with_extra_columns(table(spark, rows), "n_hit"),
            with_extra_columns(items, "window"),
        )
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in actual
    ] == [
        (0, 0, [], False),
        (0, 0, [], False),
        (12, 0, [], False),
        (2, 0, [], False),
        (20, 1, ["4"], True),
        (21, 1, ["4"], False),
        (300_014, 14, ["1"], False),
        (2, 2, ["4"], True),
        (2, 2, ["4"], True),
        (2, 2, [], True),
    ]
    assert all(map(keeps_extras, actual))


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 250])
def test_single_and_sharded_automata_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)
    items = [rng.choices("abcé", k=rng.randint(2, 9)) for _ in range(14)]
    docs = [rng.choices("abcé", k=rng.randint(0, 60)) for _ in range(40)]
    texts = [rng.choice([" ", ", ", "\n"]).join(words) for words in docs]
    benchmark = table(
        spark,
        [(item_id, " ".join(words)) for item_id, words in enumerate(items)],
        ITEMS_SCHEMA,
    )
    result_df = find_contamination(
        create_documents_df(spark, texts),
        benchmark,
        window_words=4,
        automaton_bytes=automaton_bytes,
    )
    for row, words in zip(collect_sorted_by_id(result_df), docs, strict=True):
        hits = {
            (str(item_id), pos + offset)
            for item_id, item in enumerate(items)
            for window in (
                item[start : start + 4] for start in range(max(1, len(item) - 3))
            )
            for pos in range(len(words))
            if words[pos : pos + len(window)] == window
            for offset in range(len(window))
        }
        matched_text = " ".join(
            row["text"][span["start"] : span["end"]] for span in row["hit_spans"]
        )
        assert re.findall(r"\w", matched_text) == [
            words[pos] for pos in sorted({pos for _, pos in hits})
        ]
        assert (row["n_hit"], row["item_ids"]) == (
            len({pos for _, pos in hits}),
            sorted({item_id for item_id, _ in hits}),
        )


@pytest.mark.parametrize("per_pass", [1, 100])
def test_candidate_filter_keeps_only_texts_with_matching_window(
    spark, monkeypatch, per_pass
):
    monkeypatch.setattr(decontamination, "FINGERPRINTS_PER_PASS", per_pass)
    windows = table(
        spark, [(b" one two three ",), (b" yes ",), (b" never seen ",)], "window binary"
    )
    texts = [
        "One, two: THREE",
        "one two",
        "three",
        None,
        "",
        "eyes",
        "x " * 300_000 + "yes",
        "one two and three",
    ]
    docs = (
        table(spark, [*enumerate(texts), (0, texts[0])])
        .coalesce(1)
        .select("doc_id", utf8("text").alias("data"))
    )
    assert sorted(
        row.doc_id for row in filter_candidate_texts(docs, windows).collect()
    ) == [0, 6]


def test_sharded_benchmark_matches_unsharded_result(spark, medium_data):
    docs, benchmark = (
        corpus_table(spark, medium_data, name) for name in ("documents", "benchmark")
    )
    shard_bytes = 3 * benchmark.selectExpr("sum(octet_length(text))").first()[0]
    expected = collect_sorted_by_id(find_contamination(docs, benchmark))
    assert any(row["contaminated"] for row in expected)
    assert (
        collect_sorted_by_id(
            find_contamination(docs, benchmark, automaton_bytes=shard_bytes)
        )
        == expected
    )


def test_empty_inputs(spark):
    (actual,) = collect_sorted_by_id(
        find_contamination(
            create_documents_df(spark, [QUESTION]), table(spark, [], ITEMS_SCHEMA)
        )
    )
    assert (actual["n_words"], actual["n_hit"], actual["contaminated"]) == (
        14,
        0,
        False,
    )
    assert find_contamination(
        table(spark, []), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        table(spark, []),
        table(spark, [(1, QUESTION)], ITEMS_SCHEMA),
        automaton_bytes=100,
    ).isEmpty()
