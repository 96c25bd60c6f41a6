"""Tests that batch vectorization matches the weights computed row by row with Spark expressions."""

import pytest

from paxdesk.functions.terms import term_words, words_and_pairs
from paxdesk.models import term_batches
from paxdesk.models.vocabulary import Vocabulary
from paxdesk.sources.tables import local_table
from tests.comparing import records

# Synthetic test data.
TEXTS = [
    None,
    "",
    "a",
    " no, i no go\tno go ",
    "go_on 24/7",
    "é go…no déjà vu ½½",
    "go\x00no",
    "?",
    "no no no go",
]


@pytest.mark.parametrize("rule", [words_and_pairs, term_words])
def test_vectors_match_unit_weights_across_batch_boundaries(spark, rule):
    oversized_text = "no" + " " * term_batches.BATCH_BYTES + "end"
    rows = list(enumerate([*TEXTS, oversized_text, *TEXTS]))
    reviews_df = local_table(
        spark, rows, "tweet_id bigint, clean_text string"
    ).coalesce(1)
    non_null_df = reviews_df.dropna()
    vocabulary = Vocabulary.fit(non_null_df, rule)
    vector_rows = vocabulary.vectorize(reviews_df).collect()
    actual = [
        {
            "tweet_id": row.tweet_id,
            "term": vocabulary.terms[term_idx],
            "unit_weight": float(weight),
        }
        for row in vector_rows
        for term_idx, weight in zip(row.features.indices, row.features.values)
    ]
    assert sorted(row[:2] for row in vector_rows) == rows
    expected = records(
        vocabulary.feature_rows(non_null_df).select("tweet_id", "term", "unit_weight")
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
