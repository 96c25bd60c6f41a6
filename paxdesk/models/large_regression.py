"""Softmax regression for large datasets, with a number of passes that is nearly independent of the dataset size.

A unigram and its bigrams are nearly collinear, so plain L-BFGS converges more slowly as the data outweighs the L2
penalty. This module first computes the features' Gram matrix in one aggregation and uses it to precondition L-BFGS.
Preconditioning changes the optimisation path but not the minimum, and every pass reads the full dataset.

Weights are a matrix with one row per class: the term coefficients followed by the intercept.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdesk.functions.arrays import literal_array
from paxdesk.models.vector_blocks import (
    Block,
    held_in_blocks,
    sum_partitions,
    unpack_blocks,
)

# Optimisation stops when the next step's expected decrease in mean loss falls below this.
LOSS_TOLERANCE = 1e-10

# Each task of the Gram aggregation shuffles a full matrix, which is not worth the cost for fewer examples.
EXAMPLES_PER_MATRIX = 120_000

_LBFGS_HISTORY_SIZE = 30
_ROWS_PER_BAND = 256
# A typical value of p (1 - p). Scales the Gram matrix relative to the penalty and affects only convergence speed.
_CURVATURE = 1 / 6

# A band of rows of a Cholesky factor: the part left of its diagonal block, and the inverse of that block.
Band = tuple[np.ndarray, np.ndarray]


def fit_weights(
    train_df: DataFrame,
    count: int,
    labels: Sequence[int],
    num_terms: int,
    max_iter: int,
) -> np.ndarray:
    """Fit weights for the observed ``labels``, minimising total log loss plus half the sum of squared coefficients."""
    label_index = F.array_position(literal_array(labels, "int"), F.col("label")) - 1
    penalty = np.append(np.ones(num_terms), 0)
    with held_in_blocks(train_df, label_index, count) as blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums = sum_partitions(blocks, partial(_loss_and_gradient, weights))
            return (
                sums[0] + (penalty * weights**2).sum() / 2,
                sums[1:].reshape(weights.shape) + penalty * weights,
            )

        precond = partial(_cholesky_solve, _cholesky_factor(blocks, count, penalty))
        return _minimise(
            objective,
            precond,
            np.zeros((len(labels), num_terms + 1)),
            LOSS_TOLERANCE * count,
            max_iter,
        )


def _loss_and_gradient(weights: np.ndarray, blocks: Iterator[Block]) -> np.ndarray:
    """Return a partition's log loss followed by its gradient. Only logits relative to the first class are needed."""
    loss = 0.0
    gradient = np.zeros_like(weights)
    relative_weights = weights[1:] - weights[0]
    for block in blocks:
        scores = np.vstack(
            [
                np.zeros(len(block.tags)),
                block.products(relative_weights) + relative_weights[:, -1:],
            ]
        )
        scores -= scores.max(axis=0)
        scores -= np.log(np.exp(scores).sum(axis=0))
        one_hot = block.tags == np.arange(len(weights))[:, None]
        loss -= scores[one_hot].sum()
        for class_grad, residuals in zip(gradient[1:], (np.exp(scores) - one_hot)[1:]):
            class_grad += np.bincount(
                block.terms,
                np.repeat(residuals, block.lengths) * block.weights,
                len(class_grad),
            )
            class_grad[-1] += residuals.sum()
    gradient[0] = -gradient.sum(axis=0)
    return np.append(loss, gradient)


def _partial_gram_matrix(
    size: int, blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the lower triangle of a partition's Gram matrix as indexed bands of rows."""
    row_offsets = np.cumsum(np.arange(size + 1))
    gram = np.zeros(row_offsets[-1])
    for block in blocks:
        ends = np.cumsum(block.lengths)
        lengths = block.lengths + 1
        terms = np.insert(block.terms.astype(np.intp), ends, size - 1)
        # An unpickled array has its own copy of its dtype, which makes np.add.at several times slower.
        weights = np.insert(block.weights.astype(np.float64), ends, 1)
        # Inflate the diagonal slightly so the matrix stays positive definite when sent in single precision.
        diagonal_scale = 1 + 2.0**-22 * np.repeat(lengths, lengths)
        np.add.at(gram, row_offsets[terms] + terms, weights * weights * diagonal_scale)
        positions = np.arange(len(terms)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        descending_order = np.argsort(-positions, kind="stable")
        sorted_offsets = row_offsets[terms[descending_order]]
        sorted_weights = weights[descending_order]
        for lag, num_pairs in enumerate(
            len(terms) - np.cumsum(np.bincount(positions)), 1
        ):
            lag_idx = descending_order[:num_pairs] - lag
            np.add.at(
                gram,
                sorted_offsets[:num_pairs] + terms[lag_idx],
                sorted_weights[:num_pairs] * weights[lag_idx],
            )
    for band_index, start in enumerate(range(0, size, _ROWS_PER_BAND)):
        end = min(size, start + _ROWS_PER_BAND)
        band = np.zeros((end - start, end), np.float32)
        band[np.tri(*band.shape, start, bool)] = gram[
            row_offsets[start] : row_offsets[end]
        ]
        yield band_index, band


def _cholesky_factor(blocks: RDD, count: int, penalty: np.ndarray) -> list[Band]:
    """Compute the Cholesky factor of the regularised Gram matrix. Its size depends only on the vocabulary."""
    num_partitions = min(
        math.ceil(count / EXAMPLES_PER_MATRIX), 2 * blocks.context.defaultParallelism
    )
    bands_rdd = unpack_blocks(blocks.coalesce(num_partitions)).mapPartitions(
        partial(_partial_gram_matrix, len(penalty))
    )
    bands = (
        bands_rdd.reduceByKey(partial(np.add, dtype=np.float64))
        .mapValues(np.float32)
        .collectAsMap()
    )
    factor = []
    for band_index in sorted(bands):
        band = _CURVATURE * bands.pop(band_index).astype(np.float64)
        start = band_index * _ROWS_PER_BAND
        left = _forward_substitute(factor, band[:, :start].T).T
        schur_complement = (
            band[:, start:]
            + np.diag(penalty[start : start + len(band)])
            - left @ left.T
        )
        factor.append((left, np.linalg.inv(np.linalg.cholesky(schur_complement))))
    return factor


def _forward_substitute(factor: list[Band], rhs: np.ndarray) -> np.ndarray:
    solution = rhs.copy()
    for left, inverse in factor:
        preceding, current, _ = np.split(solution, [left.shape[1], sum(left.shape)])
        current[:] = inverse @ (current - left @ preceding)
    return solution


def _cholesky_solve(factor: list[Band], gradient: np.ndarray) -> np.ndarray:
    solution = _forward_substitute(factor, gradient.T)
    for left, inverse in reversed(factor):
        preceding, current, _ = np.split(solution, [left.shape[1], sum(left.shape)])
        current[:] = inverse.T @ current
        preceding -= left.T @ current
    return solution.T


def _minimise(
    objective: Callable,
    precond: Callable,
    weights: np.ndarray,
    tol: float,
    max_iter: int,
) -> np.ndarray:
    """Run preconditioned L-BFGS with backtracking: the step size is halved until the loss decreases sufficiently."""
    (loss, gradient), history, step_size = (
        objective(weights),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_iter):
        step = -step_size * _search_direction(gradient, history, precond)
        if (expected_decrease := -np.vdot(gradient, step)) <= tol:
            break
        new_loss, new_gradient = objective(weights + step)
        if new_loss <= loss - 1e-4 * expected_decrease:
            history.append((step, new_gradient - gradient))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 2
    return weights


def _search_direction(
    gradient: np.ndarray, history: deque, precond: Callable
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, gradient) / np.vdot(step, grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = precond(gradient)
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, precond(grad_diff))
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        )
    return direction
