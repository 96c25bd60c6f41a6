"""Tests for counting terms in batches of texts."""

from pyspark.sql import functions as F

from paxdesk.functions.terms import words_and_pairs
from paxdesk.models.term_batches import count_terms, term_input_column
from paxdesk.sources.tables import local_table


def test_batch_emits_one_row_per_term_without_cross_document_bigrams(spark):
    df = local_table(
        spark, [("no, i no go",), ("go…né",), ("?",), (None,)] * 100, "text string"
    )
    batches = (
        df.select(term_input_column(F.col("text"), words_and_pairs))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    assert sorted(
        tuple(row.values())
        for batch in count_terms(batches)
        for row in batch.to_pylist()
    ) == [
        ("", 0, 400),
        ("go", 200, 200),
        ("go né", 100, 100),
        ("no", 200, 100),
        ("no go", 100, 100),
        ("no no", 100, 100),
        ("né", 100, 100),
    ]
