"""Grouping reviews into themes by k-means on their TF-IDF vectors.

Texts start in the theme that their hash names, and weights are added up as whole numbers. The grouping therefore
depends on the texts alone, and the work can be laid out to suit the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import SEED
from paxdesk.functions.arrays import literal_array, array_sum
from paxdesk.models.vector_blocks import Block, held_in_blocks, sum_partitions
from paxdesk.models.vocabulary import Vocabulary, dot_product, matrix_literal

THEMES = 12
TERMS_PER_THEME = 10

# The search ends when no more than this share of the reviews has a nearer centre than its own, and fails if it cannot.
UNSETTLED_SHARE = 0.01
MAX_ITERATIONS = 500

# Weights lie between 0 and 1, so sums of this many units per weight fit 64 bits for 8 trillion reviews.
_UNITS = 1 << 20
# No product of a review with a centre exceeds 1, so this handicap keeps an empty theme empty.
_EMPTY = 2.0


@dataclass(frozen=True)
class ThemeClusters:
    """``members`` are the reviews with ``cluster_id`` and ``distance``; ``summary`` describes each theme."""

    members: DataFrame
    summary: list[dict]


def cluster_reviews(
    cleaned: DataFrame, vocabulary: Vocabulary, themes: int = THEMES, seed: int = SEED
) -> ThemeClusters:
    """Cluster reviews by ``clean_text``. Distances are to the mean of the members that a theme ends up with."""
    vectorized = vocabulary.vectorize(cleaned)
    settled = _fit_kmeans(vectorized, themes, vocabulary.width, seed)
    assigned = vectorized.withColumn("cluster_id", _nearest_cluster_id(*settled))
    sizes, sums = vocabulary.summed_features(assigned, "cluster_id", themes)
    centres = sums / np.maximum(sizes, 1)[:, None]

    own_length = array_sum(
        F.transform(F.unwrap_udt("features")["values"], lambda weight: weight * weight)
    )
    centre_length = F.get(
        literal_array((centres**2).sum(axis=1).tolist(), "double"), "cluster_id"
    )
    squared = (
        own_length
        - 2 * dot_product(F.get(matrix_literal(centres), "cluster_id"))
        + centre_length
    )
    members = assigned.select(
        *cleaned.columns,
        "cluster_id",
        F.sqrt(F.greatest(squared, F.lit(0.0))).alias("distance"),
    )
    summary = [
        {
            "cluster_id": theme,
            "size": int(size),
            "terms": _top_terms(centre, vocabulary),
        }
        for theme, (size, centre) in enumerate(zip(sizes, centres))
        if size
    ]
    return ThemeClusters(members, summary)


def _nearest_cluster_id(centres: np.ndarray, handicaps: np.ndarray) -> Column:
    """The number of the centre that is nearest to a row's ``features``."""

    @F.arrow_udf("int")
    def nearest(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            _assign_clusters(Block.of(indices, values), centres, handicaps), pa.int32()
        )

    features = F.unwrap_udt("features")
    return nearest(features["indices"], features["values"])


def _assign_clusters(
    block: Block, centres: np.ndarray, handicaps: np.ndarray
) -> np.ndarray:
    return (block.products(centres).T - handicaps).argmax(axis=1)


def _fit_kmeans(
    vectorized: DataFrame, themes: int, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Centres, with half their squared lengths, whose nearest reviews form a settled grouping."""
    start = F.pmod(F.xxhash64(F.lit(seed), "clean_text"), F.lit(themes))
    before = now = None
    with held_in_blocks(vectorized, start, vectorized.count()) as blocks:
        for _ in range(MAX_ITERATIONS):
            table = sum_partitions(
                blocks, partial(_partial_cluster_stats, themes, width, before, now)
            ).astype(np.float64)
            sums, sizes, moved = table[:, :width], table[:, width], table[:, width + 1]
            if before is not None and moved.sum() <= UNSETTLED_SHARE * sizes.sum():
                used_first = np.argsort(before[1] == _EMPTY, kind="stable")
                return before[0][used_first], before[1][used_first]
            centres = sums / (_UNITS * np.maximum(sizes, 1))[:, None]
            before, now = now, (
                centres,
                np.where(sizes > 0, (centres**2).sum(axis=1) / 2, _EMPTY),
            )
    raise ArithmeticError(f"The themes have not settled after {MAX_ITERATIONS} passes")


def _partial_cluster_stats(
    themes: int,
    width: int,
    before: tuple | None,
    now: tuple | None,
    blocks: Iterator[Block],
) -> np.ndarray:
    """One task's part of a pass. Per theme: the summed weights of its reviews, their number, and how many are new."""
    table = np.zeros((themes, width + 2), np.int64)
    for block in blocks:
        old, new = (
            _assign_clusters(block, *state) if state else block.tags
            for state in (before, now)
        )
        cells = np.repeat(new * (width + 2), block.lengths) + block.terms
        np.add.at(
            table.reshape(-1), cells, np.rint(block.weights * _UNITS).astype(np.int64)
        )
        table[:, width] += np.bincount(new, minlength=themes)
        table[:, width + 1] += np.bincount(new[old != new], minlength=themes)
    return table


def _top_terms(centre: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    heaviest = np.argsort(-centre, kind="stable")[:TERMS_PER_THEME]
    return [vocabulary.terms[term] for term in heaviest if centre[term] > 0]
