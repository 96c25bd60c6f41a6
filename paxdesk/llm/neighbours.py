"""Cosine nearest neighbour search using one-bit quantisation with a random rotation (RaBitQ; Gao and Long, 2024).

Each vector is L2-normalised, centred on the corpus mean and randomly rotated. The index stores the signs of the rotated
residual as packed bits, plus three scalars that convert a dot product with those bits into an unbiased cosine estimate
with a known error. A search reranks only the vectors whose estimate plus error bound could still reach the top k.

A search never shuffles the index. The queries are counted and broadcast in blocks of bounded size. Each task scans its
index partition against the block, reranks locally and emits at most ``k`` rows per query, regardless of ties. Each
block's result is materialised before the next block starts, so local disk holds shuffle data for only one block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.domain import SEED
from paxdesk.llm.frames import stored
from paxdesk.llm.tasks import map_batches, to_matrix

# Low-dimensional vectors are zero-padded before rotation, as the error falls with the square root of the code length.
MIN_CODE_BITS = 256
# Error bound in standard deviations. A true neighbour exceeds it about once in a thousand times.
CONFIDENCE = 3.0
# Queries are broadcast in blocks of about this size; each block takes one scan of the index.
BLOCK_BYTES = 32 << 20

_QUERY_BATCH_SIZE = 128
# Allowance for float32 rounding error in the estimates.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VectorIndex:
    """A RaBitQ index. ``rows`` has the columns id, vector, code, scale, shift and error; ``size`` is the row count."""

    rows: DataFrame
    size: int
    centre: np.ndarray
    bits: int
    seed: int


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = SEED,
) -> VectorIndex:
    """Build an index of all valid vectors. Ids must be integers.

    A row is dropped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component, or
    does not have the most common dimension (ties go to the smaller dimension). Identical rows are deduplicated.
    """
    valid_df = stored(_filter_valid_vectors(vectors, id_column, vector_column))
    dim_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    dim, row_count = dim_counts_df.orderBy(F.desc("count"), "length").first() or (0, 0)
    valid_df = valid_df.filter(F.size("vector") == dim)

    sums_df = (
        map_batches(valid_df, _sum_unit_vectors, "position int, total double")
        .groupBy("position")
        .sum("total")
    )
    centre = np.round([total / row_count for _, total in sorted(sums_df.collect())], 4)
    bits = max(MIN_CODE_BITS, 64 * math.ceil(dim / 64))
    schema = "id long, vector array<double>, code binary, scale float, shift float, error float"
    encoded_df = map_batches(valid_df, partial(_encode, centre, bits, seed), schema)
    return VectorIndex(stored(encoded_df), row_count, centre, bits, seed)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    confidence: float = CONFIDENCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``k`` nearest neighbours found for each query as query_id, rank (1-based), neighbour_id and score.

    The score is the exact cosine similarity of the original vectors in double precision; ties go to the smaller id. A
    query never matches its own id, and returns fewer than ``k`` rows if the index is too small. Queries that fail the
    index's validation return no rows, and different queries with the same id share one ranking. Other input columns
    are dropped.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dim = len(index.centre)
    valid_df = stored(
        _filter_valid_vectors(queries, id_column, vector_column).filter(
            F.size("vector") == dim
        )
    )
    # A query takes eight bytes for its id and for each component, and sixteen for each neighbour found.
    num_blocks = max(
        1, math.ceil(valid_df.count() / max(1, block_bytes // (8 + 8 * dim + 16 * k)))
    )

    def search_block(block_id: int) -> DataFrame:
        block_df = valid_df.filter(
            F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)) == block_id
        )
        query_broadcast = queries.sparkSession.sparkContext.broadcast(
            block_df.toArrow().combine_chunks()
        )
        search = partial(
            _search,
            query_broadcast,
            index.centre,
            index.bits,
            index.seed,
            k,
            confidence,
        )
        top_k_df = stored(
            _rank_top_k(
                map_batches(
                    index.rows, search, "query_id long, neighbour_id long, score double"
                ),
                k,
            )
        )
        query_broadcast.destroy()
        return top_k_df

    neighbours_df = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    return _rank_top_k(neighbours_df, k) if num_blocks > 1 else neighbours_df


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
    )
    return scores_df.select(
        "query_id", rank.alias("rank"), "neighbour_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return typed_df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    ).distinct()


@cache
def _rotation_matrix(length: int, bits: int, seed: int) -> np.ndarray:
    """Return the first ``length`` rows of a random ``bits``-dimensional rotation; the rest only affect zero padding."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, length)))[
        0
    ].T


def _scaled_vectors_and_norms(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their L2 norms, scaled by powers of two to avoid overflow without changing cosines."""
    vectors = to_matrix(batch["vector"], np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        vectors, norms = _scaled_vectors_and_norms(batch)
        yield np.arange(vectors.shape[1]), (vectors / norms[:, None]).sum(axis=0)


def _encode(
    centre: np.ndarray, bits: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        vectors, norms = _scaled_vectors_and_norms(batch)
        residuals = vectors / norms[:, None] - centre
        rotated = residuals @ _rotation_matrix(len(centre), bits, seed)
        distance = np.linalg.norm(residuals, axis=1)
        # Cosine similarity between each rotated residual and its code; a vector at the centre needs no code.
        code_cosine = np.ones(len(residuals))
        np.divide(
            np.abs(rotated).sum(axis=1),
            distance * math.sqrt(bits),
            out=code_cosine,
            where=distance > 0,
        )
        scale = distance / (code_cosine * math.sqrt(bits))
        error = (
            distance
            * np.sqrt(np.maximum(0, 1 - code_cosine**2) / (bits - 1))
            / code_cosine
        )
        codes = [code.tobytes() for code in np.packbits(rotated > 0, axis=1)]
        yield batch["id"], batch["vector"], codes, *np.float32(
            [scale, residuals @ centre, error]
        )


def _search(
    shared: Broadcast,
    centre: np.ndarray,
    bits: int,
    seed: int,
    k: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    """Yield each broadcast query's top ``k`` in one index partition, pruning with the scores of earlier batches."""
    queries = shared.value
    query_ids = queries["id"].to_numpy()
    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), -np.inf)
    for batch in batches if len(queries) else ():
        ids, scale, shift, error = (
            batch[name].to_numpy() for name in ("id", "scale", "shift", "error")
        )
        signs = (
            np.unpackbits(to_matrix(batch["code"], np.uint8), axis=1).astype(np.float32)
            * 2
            - 1
        )
        cosines = partial(_cosine_similarities, *_scaled_vectors_and_norms(batch))
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch, norms = _scaled_vectors_and_norms(
                queries.slice(offset, _QUERY_BATCH_SIZE)
            )
            unit_queries = query_batch / norms[:, None]
            rotated = np.float32(
                (unit_queries - centre) @ _rotation_matrix(len(centre), bits, seed)
            )
            estimates = (
                (rotated @ signs.T) * scale
                + shift
                + np.float32(unit_queries @ centre)[:, None]
            )
            upper_bounds = (
                estimates
                + confidence * np.linalg.norm(rotated, axis=1)[:, None] * error
                + _ROUNDING_TOLERANCE
            )

            for i, (query, norm, estimate, upper) in enumerate(
                zip(query_batch, norms, estimates, upper_bounds), offset
            ):
                candidates = np.flatnonzero(
                    (upper >= best_scores[i, -1]) & (ids != query_ids[i])
                )
                if len(candidates) > k:
                    top_k = candidates[np.argpartition(estimate[candidates], -k)[-k:]]
                    candidates = np.union1d(
                        top_k,
                        candidates[
                            upper[candidates] >= cosines(top_k, query, norm).min()
                        ],
                    )
                merged_ids = np.concatenate([best_ids[i], ids[candidates]])
                merged_scores = np.concatenate(
                    [best_scores[i], cosines(candidates, query, norm)]
                )
                best_indices = np.lexsort((merged_ids, -merged_scores))[:k]
                best_ids[i], best_scores[i] = (
                    merged_ids[best_indices],
                    merged_scores[best_indices],
                )
    has_match = np.isfinite(best_scores)
    yield np.repeat(query_ids, has_match.sum(axis=1)), best_ids[has_match], best_scores[
        has_match
    ]


def _cosine_similarities(
    vectors: np.ndarray,
    lengths: np.ndarray,
    at: np.ndarray,
    query: np.ndarray,
    length: float,
) -> np.ndarray:
    return (vectors[at] * query).sum(axis=1) / (lengths[at] * length)
