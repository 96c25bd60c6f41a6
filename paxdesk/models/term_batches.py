"""Vectorised term counting and TF-IDF weighting over Arrow batches.

Words are dictionary-encoded per batch and bigrams are formed from the IDs, so each distinct term string is built once.
"""

from collections.abc import Iterable, Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paxdesk.functions.terms import (
    MIN_WORD_LENGTH,
    TermRule,
    term_words,
    words_and_pairs,
)

# Larger batches are split to bound the memory usage of each task.
BATCH_BYTES = 2 << 20

_LISTED_COUNTS = 4_096
_SOURCE = "_term_source"
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in ascii_letters + digits + "_"
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def term_input_column(text: Column, term_rule: TermRule) -> Column:
    """Build the batch input column: the text for ``words_and_pairs``, or the extracted terms for any other rule.

    Non-ASCII text is tokenised in Spark, so that there is a single definition of a letter.
    """
    if term_rule is not words_and_pairs:
        return F.coalesce(term_rule(text), F.array()).alias(_SOURCE)
    input_text = F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.array_join(term_words(text), " ")
    )
    return F.coalesce(input_text, F.lit("")).alias(_SOURCE)


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``total_count`` and ``doc_count`` per batch and ``term``. The empty term holds the number of documents."""
    for batch in _split_large_batches(batches):
        row_ids, term_ids, terms = _term_occurrences(batch[_SOURCE])
        keys, _ = np.unique(row_ids * len(terms) + term_ids, return_counts=True)
        totals, doc_counts = (
            np.bincount(ids, minlength=len(terms))
            for ids in (term_ids, keys % max(1, len(terms)))
        )
        yield pa.record_batch(
            {
                "term": terms.cast(pa.string()),
                "total_count": totals,
                "doc_count": doc_counts,
            }
        )
        yield pa.record_batch(
            {"term": [""], "total_count": [0], "doc_count": [batch.num_rows]}
        )


def spark_log_table(spark: SparkSession) -> np.ndarray:
    """Compute ln(1), ln(2), ... in Spark. NumPy's results can differ in the last bit, which fitting amplifies."""
    counts = F.sequence(F.lit(1), F.lit(_LISTED_COUNTS))
    return np.array(
        spark.sql("VALUES 0")
        .select(F.transform(counts, lambda count: F.ln(count)))
        .first()[0]
    )


def weigh_terms(
    known: list[str],
    idf: list[float],
    logarithms: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the source column with the ``_indices`` and L2-normalised TF-IDF ``_values`` of its ``known`` terms."""
    vocabulary = pa.array(known, pa.string())
    idf_weights = np.array(idf)
    vocab_size = max(1, len(known))
    for batch in _split_large_batches(batches):
        row_ids, term_ids, terms = _term_occurrences(batch[_SOURCE])
        vocab_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
        keys, counts = np.unique(
            (row_ids * vocab_size + vocab_ids)[vocab_ids >= 0], return_counts=True
        )
        row_ids, vocab_ids = np.divmod(keys, vocab_size)
        log_counts = np.log(
            counts,
            out=logarithms.take(counts - 1, mode="clip"),
            where=counts > len(logarithms),
        )
        weights = (1 + log_counts) * idf_weights[vocab_ids]
        norms = np.sqrt(np.bincount(row_ids, weights * weights, batch.num_rows))
        weights *= np.divide(1, norms, out=np.zeros(batch.num_rows), where=norms > 0)[
            row_ids
        ]
        offsets = np.searchsorted(row_ids, np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        indices, values = (
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (vocab_ids.astype(np.int32), weights)
        )
        yield batch.drop_columns(_SOURCE).append_column(
            "_indices", indices
        ).append_column("_values", values)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > BATCH_BYTES and (midpoint := batch.num_rows // 2):
            yield from _split_large_batches([batch[:midpoint], batch[midpoint:]])
        else:
            yield batch


def _term_occurrences(source: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and term ID of every occurrence, and the dictionary that maps IDs to terms."""
    if pa.types.is_list(source.type):
        return _dictionary_encode(source, 1)
    validity, offsets, data = source.buffers()
    translated_data = pa.py_buffer(data.to_pybytes().translate(_TO_SPACES))
    texts = pa.Array.from_buffers(
        source.type,
        len(source),
        [validity, offsets, translated_data],
        offset=source.offset,
    )
    row_ids, ids, words = _dictionary_encode(
        pc.ascii_split_whitespace(texts), MIN_WORD_LENGTH
    )

    same_row = row_ids[1:] == row_ids[:-1]
    bigrams = pa.array((ids[:-1] * len(words) + ids[1:])[same_row]).dictionary_encode()
    bigram_words = map(words.take, np.divmod(bigrams.dictionary.to_numpy(), len(words)))
    terms = pa.concat_arrays(
        [words, pc.binary_join_element_wise(*bigram_words, pa.scalar(" ", words.type))]
    )
    return (
        np.append(row_ids, row_ids[1:][same_row]),
        np.append(ids, bigrams.indices.to_numpy() + len(words)),
        terms,
    )


def _dictionary_encode(
    token_lists: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    tokens = token_lists.flatten()
    mask = pc.greater_equal(pc.binary_length(tokens), min_length)
    row_ids = pc.list_parent_indices(token_lists).filter(mask)
    encoded = tokens.filter(mask).dictionary_encode()
    return (
        row_ids.to_numpy(),
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
    )
