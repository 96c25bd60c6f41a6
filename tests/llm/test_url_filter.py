"""Tests for URL rule matching and the n-gram language models, including reference scores and held-out accuracy."""

import math
import random
import string
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from paxdesk.llm import queries, url_model
from paxdesk.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, classify_urls
from tests.comparing import records
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    random_words,
    table,
    with_extra_columns,
)

PAGES_SCHEMA = "page_id long, url string"
EXAMPLES_SCHEMA = "url string, rejected boolean"
JOIN_CONFIGS = [{}, {"broadcast_grams": 0}]

URL_CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "http://example.net": ("example.net", "", None),
    "http://example.net?x=/en/": ("example.net", "", None),
    "http://NET/": ("net", "/", "net/"),
    "http://planet/": ("planet", "/", None),
    "https://WWW.Example.net/en/A?b#c": ("www.example.net", "/en/A", "example.net/en/"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/"),
    "https://example.net/EN/": ("example.net", "/EN/", "net/"),
    "https://example.net:80/en/": ("example.net:80", "/en/", None),
    "x://É.example.com/de/\nhttp://b#": (
        "É.example.com",
        "/de/\nhttp://b",
        "example.com/de/",
    ),
    "://a.org/fr/" + "x" * 400_000: ("a.org", "/fr/" + "x" * 400_000, "org/fr/"),
}


def generate_labelled_urls(
    seed: int, count: int, noise: float = 0.0
) -> list[tuple[str, bool]]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_spam = rng.random() < 0.3
        host, page = random_words(
            rng, 2, "win bet xx pil 4u cash" if is_spam else "lib ra ry sci en news"
        )
        rows.append(
            (
                f"https://{host}.example/{page}/{rng.randrange(1000)}",
                is_spam != (rng.random() < noise),
            )
        )
    return rows


def test_rule_matching_handles_edge_case_rows(spark):
    rows = [*enumerate(URL_CASES), (20, "http://NET/"), (20, "http://NET/"), (None, "")]
    pages = with_extra_columns(table(spark, rows, PAGES_SCHEMA), "host", "rule")
    actual = collect_sorted_by_id(classify_urls(pages, queries.URL_RULES), "page_id")
    assert [(row["host"], row["path"], row["rule"]) for row in actual] == [
        URL_CASES[url] for _, url in rows
    ]
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in actual:
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], BLOCK if row["reject_probability"] > 0.5 else ALLOW
        )
        assert keeps_extras(row) and math.isfinite(row["url_score"])


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [Rule(ALLOW, "org", "/ab"), Rule(BLOCK, "x.org", "/")]
    pages = table(spark, [(1, "http://x.org/abc")], PAGES_SCHEMA)
    assert [
        apply_rules(pages, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == [ALLOW, BLOCK]


def compute_reference_scores(examples, urls: list[str], order: int) -> list[float]:
    transition_counts = defaultdict(Counter)
    context_lengths = range(order + 1)
    for url, rejected in (
        examples.dropna()
        .distinct()
        .filter("pmod(xxhash64(binary(url)), 5) != 0")
        .collect()
    ):
        padded = "|" * order + f"{url}|"
        for i in range(order, len(padded)):
            for length in context_lengths:
                transition_counts[rejected, padded[i - length : i]][padded[i]] += 1

    def log_likelihood(url: str, rejected: bool) -> float:
        padded = "|" * order + f"{url.lower()}|"
        total = 0.0
        for i in range(order, len(padded)):
            probability = 1 / 257
            for counts in filter(
                None,
                (
                    transition_counts[rejected, padded[i - length : i]]
                    for length in context_lengths
                ),
            ):
                probability = (counts[padded[i]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total

    return [
        (log_likelihood(url, True) - log_likelihood(url, False)) / (len(url) + 1)
        for url in urls
    ]


def compute_model_scores(
    spark, model: url_model.UrlModel, urls: list[str]
) -> list[float]:
    scored_df = url_model.score_urls(
        table(spark, list(enumerate(urls)), PAGES_SCHEMA), model
    )
    return [row["url_score"] for row in collect_sorted_by_id(scored_df, "page_id")]


@pytest.mark.parametrize("layout", JOIN_CONFIGS)
def test_scores_match_interpolated_ngram_reference(spark, layout):
    examples = table(
        spark,
        generate_labelled_urls(1, 60) * 2 + [("unlabelled", None)],
        EXAMPLES_SCHEMA,
    )
    model = url_model.train_url_model(examples, order=3, **layout)
    urls = [
        "",
        "h",
        "HTTPS://winbet.example/",
        "zzz~",
        *(url for url, _ in generate_labelled_urls(2, 5)),
    ]
    assert compute_model_scores(spark, model, urls) == pytest.approx(
        compute_reference_scores(examples, urls, 3)
    )


def test_scoring_sorts_positions_once_for_all_orders_and_both_models(
    spark, monkeypatch
):
    model_pair = url_model.train_url_model(
        table(spark, generate_labelled_urls(1, 60), EXAMPLES_SCHEMA)
    ).in_memory
    urls = [b"", *(url.encode() for url, _ in generate_labelled_urls(2, 5))]
    unbatched_scores = [model_pair.scores([url])[0] for url in urls]
    unique_spy = Mock(wraps=np.unique)
    monkeypatch.setattr(np, "unique", unique_spy)
    assert model_pair.scores(urls * 100).tolist() == unbatched_scores * 100
    num_positions = 100 * sum(len(url) + 1 for url in urls)
    assert (
        sum(len(call.args[0]) for call in unique_spy.call_args_list) < 2 * num_positions
    )


@pytest.mark.parametrize("order", [0, 6])
def test_scores_null_empty_and_duplicate_urls_at_min_and_max_order(spark, order):
    examples = table(spark, generate_labelled_urls(1, 60), EXAMPLES_SCHEMA)
    urls = [None, "", "h", *(url for url, _ in generate_labelled_urls(2, 3) * 2)]
    expected = compute_reference_scores(examples, [url or "" for url in urls], order)
    assert compute_model_scores(
        spark, url_model.train_url_model(examples, order=order), urls
    ) == pytest.approx(expected)


def test_model_too_large_to_broadcast_retains_singleton_ngrams(spark):
    # Use synthetic paths of random letters so that most n-grams are rare.
    rng = random.Random(7)
    urls = [
        "http://a.example/" + "".join(rng.choices(string.ascii_lowercase, k=150))
        for _ in range(2_000)
    ]
    examples = table(
        spark, [(url, i % 2 == 0) for i, url in enumerate(urls)], EXAMPLES_SCHEMA
    )
    model = url_model.train_url_model(examples)
    expected = compute_reference_scores(examples, urls[:50], url_model.ORDER)
    assert compute_model_scores(spark, model, urls[:50]) == pytest.approx(expected)
    assert model.in_memory is None and model.grams.count() > url_model.BROADCAST_GRAMS


def test_join_scoring_with_small_blocks_matches_broadcast_scoring(spark, monkeypatch):
    monkeypatch.setattr(url_model, "BLOCK_SYMBOLS", 100)
    examples = table(spark, generate_labelled_urls(8, 300, noise=0.1), EXAMPLES_SCHEMA)
    urls = [*URL_CASES, *(url for url, _ in generate_labelled_urls(9, 40) * 2)]
    pages = with_extra_columns(
        table(spark, list(enumerate(urls)), PAGES_SCHEMA), "block", "gram", "url_score"
    )
    broadcast_model, join_model = (
        url_model.train_url_model(examples, **join_config)
        for join_config in JOIN_CONFIGS
    )
    assert broadcast_model.in_memory and not join_model.in_memory
    expected, actual = (
        collect_sorted_by_id(url_model.score_urls(pages, model), "page_id")
        for model in (broadcast_model, join_model)
    )
    assert actual == expected and len(actual) == len(urls)
    assert url_model.score_urls(pages.limit(0), join_model).isEmpty()


def test_join_scoring_returns_zero_for_single_class_model(spark):
    examples = table(
        spark,
        [(url, True) for url, _ in generate_labelled_urls(10, 20)],
        EXAMPLES_SCHEMA,
    )
    assert compute_model_scores(
        spark, url_model.train_url_model(examples, broadcast_grams=0), ["", "zzz~"]
    ) == [0, 0]


@pytest.mark.parametrize("layout", JOIN_CONFIGS)
def test_held_out_accuracy(spark, layout):
    model = url_model.train_url_model(
        table(spark, generate_labelled_urls(3, 1500), EXAMPLES_SCHEMA), **layout
    )
    predictions = records(
        url_model.score_urls(
            table(spark, generate_labelled_urls(4, 500), EXAMPLES_SCHEMA), model
        )
    )
    assert (
        np.mean(
            [
                (row["reject_probability"] > 0.5) == row["rejected"]
                for row in predictions
            ]
        )
        >= 0.98
    )
    rejected_model = url_model.MarkovModel.from_table(model.grams.toArrow(), "rejected")
    symbols = np.arange(1, 258)
    assert rejected_model.probabilities(
        [symbols, ord("w") + 1 << 9 | symbols]
    ).sum() == pytest.approx(1)


def test_probabilities_are_calibrated_under_label_noise(spark):
    model = url_model.train_url_model(
        table(spark, generate_labelled_urls(5, 6000, noise=0.1), EXAMPLES_SCHEMA)
    )
    predictions = records(
        url_model.score_urls(
            table(spark, generate_labelled_urls(6, 3000, noise=0.1), EXAMPLES_SCHEMA),
            model,
        )
    )
    for predicted_rejected in (False, True):
        bin_rows = [
            row
            for row in predictions
            if (row["reject_probability"] > 0.5) == predicted_rejected
        ]
        assert (
            abs(
                np.mean(
                    [row["reject_probability"] - row["rejected"] for row in bin_rows]
                )
            )
            < 0.04
        )


@pytest.mark.parametrize("rules", [[], [Rule(BLOCK, "net")]])
def test_probability_is_neutral_when_a_training_class_is_missing(spark, rules):
    pages = table(
        spark,
        [(i, f"http://{i}.net/") for i in range(20)] + [(99, "http://a.com/")],
        PAGES_SCHEMA,
    )
    unmatched_row = collect_sorted_by_id(classify_urls(pages, rules), "page_id")[-1]
    assert (unmatched_row["verdict"], unmatched_row["reject_probability"]) == (
        ALLOW,
        0.5,
    )


def test_handles_empty_input(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), queries.URL_RULES).isEmpty()


def test_model_agrees_with_rules_on_sample_pages(spark, medium_data):
    predictions = records(queries.url_verdicts(spark, medium_data))
    assert len(predictions) == queries.corpus_table(spark, medium_data, "pages").count()
    matched_rows = [row for row in predictions if row["rule"]]
    assert (
        np.mean(
            [
                (row["reject_probability"] > 0.5) == (row["verdict"] == BLOCK)
                for row in matched_rows
            ]
        )
        >= 0.9
    )
