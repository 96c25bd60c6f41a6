"""Test nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from paxdesk.llm import neighbours, queries
from tests.comparing import records
from tests.llm.corpus import collect_sorted_by_id, table, with_extra_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list[dict], vectors: np.ndarray, query_ids: range, id_column: str
) -> float:
    """Return recall@5 against the exact nearest neighbours. Also assert that ranks and scores are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        query_results = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        ids = [row[id_column] for row in query_results]
        assert [row["rank"] for row in query_results] == [1, 2, 3, 4, 5]
        assert [row["score"] for row in query_results] == pytest.approx(
            sorted(similarities[ids], reverse=True), abs=1e-14
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


@pytest.fixture(scope="module")
def off_centre(spark):
    vectors = np.random.default_rng(1).standard_normal((2000, 48)) + 1.5
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return vectors, vectors_df, neighbours.build_index(vectors_df)


def test_estimates_are_unbiased_and_within_error_bounds(off_centre):
    vectors, _, index = off_centre
    index_table = index.rows.toArrow().sort_by("id")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = (
        np.array(
            [
                np.unpackbits(np.frombuffer(code, np.uint8))
                for code in index_table["code"].to_pylist()
            ]
        )
        * 2.0
        - 1
    )
    residuals = unit_vectors[:50] - index.centre
    dot_products = (
        residuals @ neighbours._rotation_matrix(48, index.bits, index.seed) @ signs.T
    )
    estimates = (
        dot_products * index_table["scale"].to_numpy()
        + index_table["shift"].to_numpy()
        + (unit_vectors[:50] @ index.centre)[:, None]
    )
    errors = (estimates - unit_vectors[:50] @ unit_vectors.T) / np.outer(
        np.linalg.norm(residuals, axis=1), index_table["error"].to_numpy()
    )
    assert (
        abs(errors.mean()) < 0.05
        and np.mean(np.abs(errors) < neighbours.CONFIDENCE) > 0.995
    )


@pytest.mark.parametrize("block_bytes", [neighbours.BLOCK_BYTES, 100_000])
def test_recall_with_single_and_multiple_blocks(off_centre, block_bytes):
    vectors, vectors_df, index = off_centre
    result_df = neighbours.nearest_neighbours(
        index, vectors_df.filter("vec_id % 10 = 0"), 5, block_bytes=block_bytes
    )
    assert (
        compute_recall(records(result_df), vectors, range(0, 2000, 10), "neighbour_id")
        >= 0.99
    )


def test_task_retains_top_k_across_arrow_batches(spark):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 5_000)
    vectors = np.random.default_rng(2).standard_normal((900, 16))
    vectors_df = table(
        small_batch_session, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    result_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0"), 5
    )
    assert (
        compute_recall(records(result_df), vectors, range(0, 900, 10), "neighbour_id")
        >= 0.99
    )


def test_edge_cases_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        *[(3, [2.0, 2.0])] * 2,
        (2, [2.0**900] * 2),
        (1, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_extra_columns(
        table(spark, rows + list(enumerate(invalid_vectors, 10)), VECTORS_SCHEMA),
        "vector",
        "score",
        "rank",
    )
    result_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0"), 5
    )
    tied_score = 1 / math.sqrt(2)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, tied_score),
        (0, 2, 3, tied_score),
        (0, 3, 1, -1),
    ]


def test_many_identical_vectors_are_ranked_by_id(spark):
    vectors_df = table(
        spark, [(vec_id, [3.0, 4.0]) for vec_id in range(600)], VECTORS_SCHEMA
    )
    result_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id IN (1, 500)"), 2
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (1, 1, 0),
        (1, 2, 2),
        (500, 1, 0),
        (500, 2, 1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df, 5
    ).isEmpty()


def test_query_recall_on_sample_embeddings(spark, medium_data):
    rows = collect_sorted_by_id(
        queries.corpus_table(spark, medium_data, "embeddings"), "vec_id"
    )
    actual = records(queries.nearest_embeddings(spark, medium_data))
    assert (
        compute_recall(
            actual,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 50),
            "vec_id",
        )
        >= 0.98
    )
