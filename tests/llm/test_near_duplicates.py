"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from paxdesk.llm import near_duplicates
from paxdesk.llm.components import connected_components
from paxdesk.llm.minhash import MinHash
from paxdesk.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    collect_sorted_by_id,
    keeps_extras,
    create_documents_df,
    random_words,
    table,
    with_extra_columns,
)

STRICT_MINHASH = MinHash(percent=85)


def deduplicate_brute_force(
    texts: list[str | None], threshold_percent: int
) -> list[dict]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i in range(len(texts))
    ]


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_estimates_are_unbiased_and_bands_collide_at_expected_rate(bits):
    minhash = MinHash(percent=85, bits=bits)
    estimates = []
    collision_rates = []
    for trial in range(300):
        words = make_numbered_words(f"w{trial}x", 104).encode().split()
        (_, buckets, signature), (_, other_buckets, other_signature) = minhash.sketch(
            words
        ), minhash.sketch(words[:89])
        estimates += minhash.estimate(
            *(
                np.frombuffer(sig, np.uint64)[None]
                for sig in (signature, other_signature)
            )
        ).tolist()
        collision_rates.append(np.mean(buckets == other_buckets))
    assert len(signature) == 32 * bits
    assert (
        np.mean(estimates) == pytest.approx(0.85, abs=0.006)
        and min(estimates) > minhash.least_estimate
    )
    assert (
        np.mean(collision_rates) == pytest.approx(0.85**minhash.band_rows, abs=0.02)
        and min(collision_rates) > 0
    )


def test_edge_cases_and_similarity_threshold_boundary(spark):
    long_text = " ".join(random_words(random.Random(1), 60_000))
    texts = [
        None,
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        make_numbered_words("p", 104),
        make_numbered_words("p", 89),
        make_numbered_words("q", 104),
        make_numbered_words("q", 88),
    ]
    texts += [
        "la " * 9,
        "la " * 900,
        long_text,
        long_text + " more",
        long_text[: len(long_text) * 3 // 4],
    ]
    actual = collect_sorted_by_id(
        near_duplicate_groups(
            with_extra_columns(create_documents_df(spark, texts), "kept", "words"),
            minhash=STRICT_MINHASH,
        )
    )
    assert actual == deduplicate_brute_force(texts, 85)
    assert [row["kept"] for row in actual[12:16]] == [True, False, True, True]


@pytest.mark.parametrize("block_members", [256, 2])
def test_clusters_and_chains_with_and_without_bucket_splitting(spark, block_members):
    rng = random.Random(2)
    variants = [random_words(rng, 110)]
    for i in range(70):
        mutated = list(rng.choice(variants))
        for _ in range(rng.randint(1, 3)):
            mutated[rng.randrange(110)] = f"new{i}"
        variants.append(mutated)
    chain = make_numbered_words("c", 300).split()
    texts = [
        " ".join(words)
        for words in variants
        + [variants[5]] * 40
        + [chain[start : start + 100] for start in range(0, 200, 7)]
    ]
    rng.shuffle(texts)
    result_df = near_duplicate_groups(
        create_documents_df(spark, texts),
        minhash=STRICT_MINHASH,
        block_members=block_members,
    )
    assert collect_sorted_by_id(result_df) == deduplicate_brute_force(texts, 85)


def test_prunes_partial_overlaps_before_cross_block_comparison(spark, monkeypatch):
    passage = make_numbered_words("p", 100)
    original_tiles_across_blocks = near_duplicates._tiles_across_blocks
    candidate_counts = []

    def spy_tiles_across_blocks(members, layout):
        candidate_counts.append(
            members.join(layout, "bucket").select("node").distinct().count()
        )
        return original_tiles_across_blocks(members, layout)

    monkeypatch.setattr(near_duplicates, "WIDE_BUCKET_BLOCKS", 0)
    monkeypatch.setattr(
        near_duplicates, "_tiles_across_blocks", spy_tiles_across_blocks
    )
    texts = [
        f"{passage} {make_numbered_words(f'own{i}x', 4 if i % 50 == 7 else 25)}"
        for i in range(300)
    ]
    actual = collect_sorted_by_id(
        near_duplicate_groups(
            create_documents_df(spark, texts), minhash=STRICT_MINHASH, block_members=4
        )
    )
    assert (
        actual == deduplicate_brute_force(texts, 85)
        and sum(not row["kept"] for row in actual) == 5
    )
    assert candidate_counts == [6]


def test_duplicate_rows_and_null_ids(spark):
    near_duplicate_rows = [
        (4, make_numbered_words("w", 100)),
        (4, make_numbered_words("w", 101)),
    ]
    docs = table(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (None, "A B"),
            (2, None),
            (2, None),
            (3, None),
            *near_duplicate_rows,
        ],
    )
    groups = [
        (row["doc_id"], row["component_id"], row["kept"])
        for row in collect_sorted_by_id(near_duplicate_groups(docs))
    ]
    assert groups == [(doc_id, doc_id, True) for doc_id in (1, 1, 2, 2, 3, 4, 4)] + [
        (None, 1, False)
    ]
    deduplicated = collect_sorted_by_id(drop_near_duplicates(with_extra_columns(docs)))
    assert [row["doc_id"] for row in deduplicated] == [1, 2, 3, 4] and all(
        map(keeps_extras, deduplicated)
    )


def test_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(i, i + 1) for i in range(99)]
        + [(200, 201 + i) for i in range(300)]
        + [(900, 901), (901, 900)]
    )
    component_sizes = (
        connected_components(table(spark, edges, "a long, b long"))
        .groupBy("component")
        .count()
    )
    assert sorted(row["count"] for row in component_sizes.collect()) == [2, 100, 301]
