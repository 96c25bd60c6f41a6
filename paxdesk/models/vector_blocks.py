"""Sparse feature vectors packed into blocks, so iterative training copies bytes instead of converting rows."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.models.training import EXAMPLES_PER_TASK
from paxdesk.operators.shaping import SALT_BUCKETS
from paxdesk.sources.shipping import ship_package

# Approximate number of nonzero weights per block, regardless of row length.
NONZEROS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class Block:
    """Sparse rows stored as flat ``terms`` and ``weights`` arrays. Each row has ascending terms, a length and a tag."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    tags: np.ndarray | None = None

    @classmethod
    def of(
        cls, indices: pa.Array, values: pa.Array, tags: np.ndarray | None = None
    ) -> "Block":
        """Build a block from Arrow list arrays of term indices and weights."""
        return cls(
            indices.value_lengths().to_numpy(),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            tags,
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row in the flat arrays."""
        return np.cumsum(self.lengths) - self.lengths

    def products(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row of ``matrix`` with each row of the block."""
        non_empty = self.lengths > 0
        terms = self.terms.astype(np.intp)
        starts = self.starts[non_empty]
        products = np.zeros((len(matrix), len(non_empty)))
        for matrix_row, output_row in zip(matrix, products):
            output_row[non_empty] = np.add.reduceat(
                matrix_row.take(terms) * self.weights, starts
            )
        return products


@contextmanager
def held_in_blocks(vectorized: DataFrame, tag: Column, count: int) -> Iterator[RDD]:
    """Cache the ``features`` and integer ``tag`` of ``count`` rows as blocks for ``sum_partitions``."""
    ship_package(vectorized.sparkSession)
    tagged = vectorized.select(
        F.unwrap_udt("features").alias("features"), tag.alias("tag")
    )
    packed = tagged.select("features.indices", "features.values", "tag").mapInArrow(
        _pack_blocks, "block binary"
    )
    blocks = packed.coalesce(max(1, math.ceil(count / EXAMPLES_PER_TASK))).rdd.persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def sum_partitions(
    blocks: RDD, sum_func: Callable[[Iterator[Block]], np.ndarray]
) -> np.ndarray:
    """Apply ``sum_func`` to the blocks of each partition and sum the results in a single pass."""
    sums = unpack_blocks(blocks).mapPartitions(lambda partition: [sum_func(partition)])
    return sums.treeAggregate(
        sum_func(iter(())),
        add,
        add,
        depth=1 if sums.getNumPartitions() <= SALT_BUCKETS else 2,
    )


def unpack_blocks(blocks: RDD) -> RDD:
    """Deserialize cached blocks into ``Block`` instances."""
    return blocks.map(lambda row: pickle.loads(row.block))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = np.cumsum(batch[0].value_lengths().to_numpy()) // NONZEROS_PER_BLOCK
        _, starts, sizes = np.unique(block_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            indices, values, tags = batch.slice(start, size).columns
            block = Block.of(indices, values, tags.to_numpy())
            downcast_terms = block.terms.astype(
                np.min_scalar_type(block.terms.max(initial=0))
            )
            yield pa.record_batch(
                {"block": [pickle.dumps(replace(block, terms=downcast_terms))]}
            )
