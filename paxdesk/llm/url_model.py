"""URL classification with two byte-level language models.

One variable-order Markov model is trained on the accepted URLs and one on the rejected URLs. Each predicts the next
byte from the longest known context, interpolated with shorter contexts by Witten-Bell smoothing (Witten and Bell,
1991). A URL's score is the per-byte log-likelihood ratio of the two models. Isotonic regression on held-out URLs
calibrates the score to a probability (Zadrozny and Elkan, 2002).

The models are stored as a Spark table of all observed n-grams. A small table is broadcast. A larger one is joined with
blocks of URLs, so that each block fetches only the rows it needs. Both strategies produce the same scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.llm.frames import left_join_as_struct, stored, utf8, with_struct_fields
from paxdesk.llm.logistic import sigmoid
from paxdesk.llm.tasks import make_batch_udf, map_batches, map_groups, run_bounds

ORDER = 5

# Maximum number of n-grams (40 bytes each) for which the table is broadcast.
BROADCAST_GRAMS = 1 << 19
# Approximate number of symbols per URL block when joining a larger table. Each symbol needs one n-gram per order.
BLOCK_SYMBOLS = 1 << 18

# Distinct URLs are hashed into this many folds, one of which is held out for calibration.
_FOLDS = 5
# Calibration clips scores to this bound and rounds them to three decimals, leaving at most 40,001 distinct values.
_SCORE_BOUND = 20.0

# A symbol is a byte value plus one, or the URL boundary marker. An n-gram is packed into one integer, with the last
# symbol in the lowest bits.
_EDGE = 257
_SYMBOL_BITS = 9
_SYMBOLS_AT_ONCE = 1 << 18

_SIDES = {"accepted": False, "rejected": True}
_JUDGEMENT = "url_score double, reject_probability double"


@dataclass(frozen=True)
class MarkovModel:
    """Sorted ``grams`` with their discounted probabilities, and sorted ``contexts`` with their escape probabilities."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table, class_name: str) -> "MarkovModel":
        """Build the model for one class ("accepted" or "rejected") from rows of ``UrlModel.grams``."""
        lookups = (
            table.select(["gram", f"{class_name}_{stat}"]).drop_null().sort_by("gram")
            for stat in ("share", "escape")
        )
        return cls(
            *(column.to_numpy() for lookup in lookups for column in lookup.columns)
        )

    def probabilities(
        self,
        grams_by_order: list[np.ndarray],
        inverse_indices: list[np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the probability of the symbol at each position, given the n-grams ending there, shortest first.

        With ``inverse_indices`` from ``_distinct_by_order``, each distinct n-gram is passed and looked up only once.
        """
        probs = 1 / _EDGE
        for order, grams in enumerate(grams_by_order):
            escape = _lookup_sorted(
                self.contexts, self.escapes, grams >> _SYMBOL_BITS, 1.0
            )
            probs = _lookup_sorted(self.grams, self.shares, grams, 0.0) + escape * probs
            if inverse_indices:
                probs = probs[inverse_indices[order]]
        return probs


@dataclass(frozen=True)
class MarkovPair:
    """Both language models in memory, either complete or limited to the n-grams that one URL block needs."""

    accepted: MarkovModel
    rejected: MarkovModel
    order: int

    @classmethod
    def from_table(cls, table: pa.Table, order: int) -> "MarkovPair":
        """Build both models from rows of ``UrlModel.grams``."""
        return cls(
            *(MarkovModel.from_table(table, class_name) for class_name in _SIDES), order
        )

    def scores(self, urls: list[bytes]) -> np.ndarray:
        """Return the per-symbol log-likelihood ratio (rejected over accepted) of each URL."""
        totals = np.zeros(len(urls))
        if len(self.accepted.grams) and len(self.rejected.grams):
            for url_indices, grams in _extract_ngrams(urls, self.order):
                distinct, inverse_indices = _distinct_by_order(grams, self.order)
                ratios = self.rejected.probabilities(
                    distinct, inverse_indices
                ) / self.accepted.probabilities(distinct, inverse_indices)
                np.add.at(totals, url_indices, np.log(ratios))
        return totals / [len(url) + 1 for url in urls]


@dataclass(frozen=True)
class UrlModel:
    """Both language models, plus the scores and probabilities at the knots of the calibration ``curve``.

    ``grams`` has one row per ``gram`` with, for each class, its discounted probability (share) and its escape
    probability as a context; null means unseen. ``in_memory`` holds the same data if it is small enough to broadcast.
    """

    grams: DataFrame
    order: int
    in_memory: MarkovPair | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None


def train_url_model(
    examples: DataFrame,
    url_column: str = "url",
    rejected_column: str = "rejected",
    order: int = ORDER,
    broadcast_grams: int = BROADCAST_GRAMS,
) -> UrlModel:
    """Train on all labelled URLs, using four fifths for n-gram counts and the rest for calibration.

    URLs are deduplicated per label. A null URL is treated as empty, and rows with a null label are dropped. Contexts
    have up to ``order`` bytes. N-grams are never pruned; ``broadcast_grams`` only sets the broadcast threshold. If a
    class has no training URLs, every score is 0; if it has no calibration URLs, the raw score is used as the log-odds.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    labelled = examples.select(
        utf8(url_column).alias("url"), F.col(rejected_column).alias("rejected")
    ).dropna()
    labelled = stored(labelled.distinct())
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_FOLDS)) == 0

    counts = map_batches(
        labelled.filter(~is_held_out),
        partial(_count_ngrams, order),
        "rejected boolean, gram long, n long",
    )
    grams = stored(_estimate_ngram_probabilities(counts))
    in_memory = (
        MarkovPair.from_table(grams.toArrow(), order)
        if grams.count() <= broadcast_grams
        else None
    )
    return _calibrate(UrlModel(grams, order, in_memory), labelled.filter(is_held_out))


def score_urls(rows: DataFrame, model: UrlModel, url_column: str = "url") -> DataFrame:
    """Add ``url_score`` and ``reject_probability``, computed over the full URL. A null URL is treated as empty.

    A broadcast model needs no shuffle. A larger model scores the distinct URLs and joins the results back.
    """
    if model.in_memory is None:
        scored = _score_by_join(rows.select(utf8(url_column).alias("url")), model)
        joined, struct_column = left_join_as_struct(
            rows, utf8(url_column), scored, "url"
        )
        return with_struct_fields(joined, F.col(struct_column)).drop(struct_column)
    spark, curve = rows.sparkSession, model.curve
    broadcast_models = spark.sparkContext.broadcast(model.in_memory)
    score_udf = make_batch_udf(
        spark,
        lambda urls: _score_batch(broadcast_models.value, curve, urls),
        _JUDGEMENT,
    )
    return with_struct_fields(rows, score_udf(utf8(url_column)))


def _estimate_ngram_probabilities(counts: DataFrame) -> DataFrame:
    """Build ``UrlModel.grams``. Each context's remaining probability mass (escape) goes to the next shorter context."""
    totals = counts.groupBy("rejected", "gram").agg(F.sum("n").alias("n"))
    context = F.shiftright("gram", _SYMBOL_BITS)
    # Each window partition has at most 257 rows, one per symbol.
    context_window = Window.partitionBy("rejected", "context")
    denominator = F.sum(F.col("n") + 1).over(context_window)
    n_symbols = F.count("*").over(context_window)
    estimates = totals.withColumn("context", context).withColumns(
        {"share": F.col("n") / denominator, "escape": n_symbols / denominator}
    )
    stacked = estimates.selectExpr(
        "rejected",
        "stack(2, gram, share, NULL, context, NULL, escape) AS (gram, share, escape)",
    )
    aggregations = [
        F.max(F.when(F.col("rejected") == is_rejected, F.col(stat))).alias(
            f"{class_name}_{stat}"
        )
        for class_name, is_rejected in _SIDES.items()
        for stat in ("share", "escape")
    ]
    return stacked.groupBy("gram").agg(*aggregations)


def _score_by_join(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Score each distinct ``url``. N-grams are deduplicated per block so that common ones do not skew the join."""
    urls = stored(urls.distinct())
    n_blocks = (
        urls.select(F.sum(F.length("url") + 1)).first()[0] or 0
    ) // BLOCK_SYMBOLS + 1
    # Salt the hash: reusing the one from the holdout split would concentrate the held-out URLs in a few blocks.
    bucketed = urls.withColumn(
        "block", F.pmod(F.xxhash64(F.lit("block"), "url"), F.lit(n_blocks))
    )
    required_grams = map_groups(
        bucketed,
        "block",
        partial(_required_ngrams, model.order),
        "block long, gram long",
    )
    cogrouped = bucketed.groupBy("block").cogroup(
        required_grams.join(model.grams, "gram").groupBy("block")
    )
    return stored(
        cogrouped.applyInArrow(
            partial(_score_block, model.order, model.curve), f"url binary, {_JUDGEMENT}"
        )
    )


def _calibrate(model: UrlModel, held_out: DataFrame) -> UrlModel:
    score = F.round(
        F.greatest(F.least("url_score", F.lit(_SCORE_BOUND)), F.lit(-_SCORE_BOUND)), 3
    )
    bins = sorted(
        score_urls(held_out, model)
        .groupBy(score)
        .agg(F.count_if("rejected"), F.count("*"))
        .collect()
    )
    scores, rejected_counts, counts = np.array(bins, float).reshape(-1, 3).T
    n_rejected = rejected_counts.sum()
    n_accepted = (counts - rejected_counts).sum()
    if not (n_rejected and n_accepted and scores.any()):
        return model

    # Pool adjacent violators: merge neighbouring score bins until the rejection rate is strictly increasing.
    pools = []
    for max_score, positives, size in bins:
        min_score = max_score
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((min_score, max_score, positives, size))
    knots = {
        bound: positives / size
        for min_score, max_score, positives, size in pools
        for bound in (min_score, max_score)
    }
    # Clip the probabilities, since a finite sample cannot justify exactly 0 or 1.
    probs = np.clip(
        list(knots.values()), 1 / (n_accepted + 2), 1 - 1 / (n_rejected + 2)
    )
    return replace(model, curve=(np.array(list(knots)), probs))


def _extract_ngrams(
    urls: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the URL index of each position and the longest n-gram ending there.

    A URL has one position per byte and one for its end. Contexts are left-padded with the boundary marker.
    """
    sizes = np.array([len(url) + 1 for url in urls], np.int64)
    ends = np.cumsum(sizes)
    symbols = (
        np.frombuffer(b"".join(url.lower() + b" " for url in urls), np.uint8).astype(
            np.int16
        )
        + 1
    )
    symbols[ends - 1] = _EDGE
    for start in range(0, len(symbols), _SYMBOLS_AT_ONCE):
        positions = np.arange(start, min(start + _SYMBOLS_AT_ONCE, len(symbols)))
        url_indices = np.searchsorted(ends, positions, "right")
        prev_boundary = (ends - sizes - 1)[url_indices]
        grams = symbols[positions].astype(np.int64)
        for lag in range(1, order + 1):
            lagged_symbols = symbols[np.maximum(positions - lag, prev_boundary)].astype(
                np.int64
            )
            grams |= lagged_symbols << lag * _SYMBOL_BITS
        yield url_indices, grams


def _ngram_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << length * _SYMBOL_BITS) - 1)


def _distinct_by_order(
    grams: np.ndarray, order: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the distinct suffixes of ``grams`` for each order, shortest first, and their inverse indices.

    Each order is derived from the distinct n-grams of the next higher order, and its inverse indices map those n-grams
    to their suffixes. The last index array maps ``grams`` itself.
    """
    distinct, inverse_indices = [], []
    for length in range(order + 1, 0, -1):
        grams, inverse = np.unique(_ngram_suffixes(grams, length), return_inverse=True)
        distinct.append(grams)
        inverse_indices.append(inverse)
    return distinct[::-1], inverse_indices[::-1]


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _count_ngrams(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for is_rejected in (False, True):
            for _, grams in _extract_ngrams(
                batch.filter(pc.equal(batch["rejected"], is_rejected))[
                    "url"
                ].to_pylist(),
                order,
            ):
                grams_by_order = [
                    _ngram_suffixes(grams, length) for length in range(1, order + 2)
                ]
                distinct, counts = np.unique(
                    np.concatenate(grams_by_order), return_counts=True
                )
                yield np.full(len(distinct), is_rejected), distinct, counts


def _required_ngrams(order: int, table: pa.Table) -> Iterator:
    """Yield the distinct n-grams and contexts needed to score each block of URLs."""
    block_ids = table["block"].to_numpy()
    for start, end in pairwise(run_bounds(block_ids)):
        chunks = _extract_ngrams(table["url"][start:end].to_pylist(), order)
        grams = np.concatenate(
            [
                suffixes
                for _, longest in chunks
                for suffixes in _distinct_by_order(longest, order)[0]
            ]
        )
        required_grams = np.union1d(grams, grams >> _SYMBOL_BITS)
        yield np.full(len(required_grams), block_ids[start]), required_grams


def _score_block(
    order: int, curve: tuple | None, urls: pa.Table, grams: pa.Table
) -> pa.Table:
    scored = _score_batch(MarkovPair.from_table(grams, order), curve, urls["url"])
    return pa.Table.from_struct_array(scored).add_column(0, "url", urls["url"])


def _score_batch(
    models: MarkovPair, curve: tuple | None, urls: pa.Array | pa.ChunkedArray
) -> pa.Array:
    scores = models.scores(urls.to_pylist())
    probs = np.interp(scores, *curve) if curve else sigmoid(scores)
    return pa.StructArray.from_arrays(
        [scores, probs], ["url_score", "reject_probability"]
    )
