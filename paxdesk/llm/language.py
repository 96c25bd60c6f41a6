"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds its letter vectors: each is rotated by its
position in the trigram and the three are multiplied. A text's profile bundles (sums) its trigram vectors, and a
language's prototype does the same for all its training text. The prediction is the language with the highest cosine
similarity.

One trigram is centred on each letter, with non-letters treated as spaces. A trigram is weighted by the square root of
its count, so that a frequently repeated line does not dominate the profile. Weights are integers, which keeps the sums
exact and the results independent of partitioning.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdesk.llm.frames import stored, utf8, with_struct_fields
from paxdesk.llm.tasks import make_batch_udf, map_batches, run_bounds, mix64

UNDETERMINED = "und"
DIMENSIONS = 2048

# Prototypes are broadcast in blocks of about this size: two thousand languages at the default dimensions.
PROTOTYPE_BLOCK_BYTES = 32 << 20

_LETTER_BITS = 21
_PIECE_CHARS = 1 << 18
_TEXTS_AT_ONCE = 256
_TRIGRAMS_AT_ONCE = 512

# Distinct trigrams, each packed into one integer, and their counts.
Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``prototypes`` has the columns lang, position and value, with ``dimensions`` rows per language."""

    prototypes: DataFrame
    dimensions: int

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated profiles. Lower scores are noise."""
        return 3 / math.sqrt(self.dimensions)


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguageModel:
    """Train one prototype per language on the full text of all documents. Rows are not deduplicated.

    Rows with a null language, a null text or no letters are ignored; if none remain, the model is empty. Trigram counts
    are pre-aggregated and then shuffled by language and trigram, so a dominant language does not cause skew.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("dimensions must be a multiple of 64, from 192 on")
    labelled = docs.select(
        F.col(lang_column).cast("string").alias("lang"), utf8(text_column).alias("text")
    ).dropna()
    counts = map_batches(
        labelled, _count_by_language, "lang string, trigram long, n long"
    )
    totals = (
        counts.groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("lang")
    )
    partial_profiles = map_batches(
        totals,
        partial(_build_language_profiles, dimensions),
        "lang string, part array<long>",
    )
    values = partial_profiles.select(
        "lang", F.posexplode("part").alias("position", "value")
    )
    return LanguageModel(
        stored(values.groupBy("lang", "position").agg(F.sum("value").alias("value"))),
        dimensions,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``: the nearest language to the full text and its cosine similarity, from 0 to 1.

    Ties go to the language that sorts first. A null text, a text without letters, and any text under an empty model
    get ``und`` and 0. Requires one pass over the documents per block of prototypes, and no shuffle.
    """
    spark = docs.sparkSession
    num_blocks = max(1, math.ceil(model.prototypes.count() * 8 / PROTOTYPE_BLOCK_BYTES))
    best_match = [F.lit(UNDETERMINED), F.lit(-1.0)]
    for block_id in range(num_blocks):
        prototypes = model.prototypes.filter(
            F.pmod(F.xxhash64("lang"), F.lit(num_blocks)) == block_id
        )
        broadcast = spark.sparkContext.broadcast(
            _as_matrix(prototypes.toArrow(), model.dimensions)
        )
        predict_udf = make_batch_udf(
            spark,
            partial(_nearest_language, broadcast),
            "lang_pred string, score double",
        )
        docs = with_struct_fields(
            stored(docs) if block_id else docs,
            predict_udf(utf8(text_column), *best_match),
        )
        best_match = [F.col("lang_pred"), F.col("score")]
    return docs.withColumn("score", F.greatest("score", F.lit(0.0)))


def trigram_counts(data: bytes) -> Counts:
    """Count the trigrams of a UTF-8 text. Long texts are processed in overlapping chunks to bound memory."""
    text = data.decode(errors="replace")
    padded, chunk_counts = f" {text} ", []
    for start in range(0, len(text) or 1, _PIECE_CHARS):
        letters = _letter_table()[
            np.frombuffer(
                padded[start : start + _PIECE_CHARS + 2].encode("utf-32-le"), "<u4"
            )
        ]
        trigrams = (
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        )
        chunk_counts.append(np.unique(trigrams[letters[1:-1] != 0], return_counts=True))
    return _merge_counts(chunk_counts)


def encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a bit vector. A set bit represents -1, so XOR is equivalent to multiplication."""
    word_indices = np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    trigram_vectors = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(3):
        letters, inverse = np.unique(
            trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        letter_vectors = mix64(
            letters.astype(np.uint64)[:, None] << np.uint64(32) | word_indices
        )
        trigram_vectors ^= np.roll(letter_vectors, position, axis=1)[inverse]
    return np.unpackbits(trigram_vectors.view(np.uint8), axis=1)


def build_profiles(text_counts: Sequence[Counts], dimensions: int) -> np.ndarray:
    """Build one profile per entry of ``text_counts``. Distinct trigrams are encoded once and summed by a matrix product."""
    trigrams, col_indices = np.unique(
        np.concatenate([grams for grams, _ in text_counts]), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(len(text_counts)), [len(grams) for grams, _ in text_counts]
    )
    weights = np.rint(
        4 * np.sqrt(np.concatenate([counts for _, counts in text_counts]))
    )
    total_weights = np.bincount(row_indices, weights, len(text_counts))
    exact_dtype = np.float32 if total_weights.max() < 1 << 24 else np.float64

    negative_weights = np.zeros((len(text_counts), dimensions), exact_dtype)
    for start in range(0, len(trigrams), _TRIGRAMS_AT_ONCE):
        batch = trigrams[start : start + _TRIGRAMS_AT_ONCE]
        batch_indices = np.flatnonzero(
            (col_indices >= start) & (col_indices < start + len(batch))
        )
        weight_matrix = np.zeros((len(text_counts), len(batch)), exact_dtype)
        weight_matrix[
            row_indices[batch_indices], col_indices[batch_indices] - start
        ] = weights[batch_indices]
        negative_weights += weight_matrix @ encode_trigrams(batch, dimensions).astype(
            exact_dtype
        )
    return total_weights[:, None] - 2.0 * negative_weights


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters), np.int64
    )


def _merge_counts(parts: Sequence[Counts]) -> Counts:
    if len(parts) == 1:
        return parts[0]
    trigrams, inverse = np.unique(
        np.concatenate([grams for grams, _ in parts]), return_inverse=True
    )
    return trigrams, np.bincount(
        inverse, np.concatenate([counts for _, counts in parts])
    ).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        counts_by_language = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts_by_language[lang].append(trigram_counts(text))
        for lang, text_counts in counts_by_language.items():
            trigrams, counts = _merge_counts(text_counts)
            yield pa.repeat(lang, len(trigrams)), trigrams, counts


def _build_language_profiles(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        langs, trigrams, counts = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        bounds = run_bounds(langs)
        for start, stop in zip(bounds, bounds[1:]):
            partial_profile = build_profiles(
                [(trigrams[start:stop], counts[start:stop])], dimensions
            )
            yield [langs[start]], list(partial_profile.astype(np.int64))


def _as_matrix(prototypes: pa.Table, dimensions: int) -> tuple[list[str], np.ndarray]:
    sorted_prototypes = prototypes.sort_by(
        [("lang", "ascending"), ("position", "ascending")]
    )
    labels = (
        sorted_prototypes["lang"]
        .take(np.arange(0, len(sorted_prototypes), dimensions))
        .to_pylist()
    )
    return labels, sorted_prototypes["value"].to_numpy().astype(np.float64).reshape(
        -1, dimensions
    )


def _nearest_language(
    shared: Broadcast, texts: pa.Array, langs: pa.Array, scores: pa.Array
) -> list[tuple[str, float]]:
    """Score texts against one block of prototypes, keeping the previous ``langs`` and ``scores`` where they are better."""
    labels, prototypes = shared.value
    best_matches = list(zip(langs.to_pylist(), scores.to_pylist()))
    for start in range(0, len(texts) if labels else 0, _TEXTS_AT_ONCE):
        text_counts = [
            trigram_counts(text)
            for text in texts[start : start + _TEXTS_AT_ONCE].to_pylist()
        ]
        profiles = build_profiles(text_counts, prototypes.shape[1])
        norm_products = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
        )
        similarities = np.clip(
            profiles @ prototypes.T / np.maximum(norm_products, 1), 0, 1
        )
        for i, ((trigrams, _), text_scores) in enumerate(
            zip(text_counts, similarities), start
        ):
            if len(trigrams):
                candidate = (labels[text_scores.argmax()], float(text_scores.max()))
                best_matches[i] = min(
                    best_matches[i], candidate, key=lambda pair: (-pair[1], pair[0])
                )
    return best_matches
