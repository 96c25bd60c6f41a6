"""Encode text to token IDs, decode them, and incrementally update encodings when the text changes.

Uses the ``prefix_bpe`` tokenizer. Every operator here works row by row without a shuffle; only the vocabulary, whose
size does not depend on the corpus, is broadcast.
"""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.llm.frames import utf8, with_struct_fields
from paxdesk.llm.prefix_bpe import Tokenizer
from paxdesk.llm.tasks import make_batch_udf, run_bounds

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Encoding needs dozens of times the input size in working memory.
_ENCODE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file: one base64-encoded token and its rank per line."""

    rank_lines: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a rank file on the driver. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, built lazily once per Python worker."""
        entries = (
            line.split() for line in self.rank_lines.splitlines() if line.strip()
        )
        return Tokenizer(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.rank_lines,)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize the full text, without special tokens, and add ``token_ids`` and ``n_tokens``.

    Null or empty text has no tokens. Invalid UTF-8 bytes are read as U+FFFD. Duplicate rows are all encoded.
    Letter and number character classes follow Unicode 16, as in the tiktoken library.
    """
    encode_udf = _make_tokenizer_udf(
        docs, vocabulary, _encode, "token_ids array<int>, n_tokens long"
    )
    return with_struct_fields(docs, encode_udf(utf8(text_column)))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Like ``encode``, but add only ``n_tokens``; the token IDs never leave the Python worker."""
    return with_struct_fields(
        docs,
        _make_tokenizer_udf(docs, vocabulary, _count, "n_tokens long")(
            utf8(text_column)
        ),
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, which is null for a null array or any null or unknown ID."""
    return docs.withColumn(
        "decoded", _make_tokenizer_udf(docs, vocabulary, _decode, "binary")(ids_column)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single Python worker per task; chaining them would need two.

    Also adds ``packed_ids``: the token IDs as little-endian 32-bit integers, the format that training jobs read.
    """
    schema = "token_ids array<int>, n_tokens long, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs,
        _make_tokenizer_udf(docs, vocabulary, _round_trip, schema)(utf8(text_column)),
    )


def edit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update the ``token_ids`` and ``n_tokens`` from ``encode`` for a text edit, re-encoding only around the edit.

    Replaces the characters from ``start`` (0-based) up to ``end`` with ``replacement``. Null positions mean the end of
    the text, out-of-range positions are clamped, and a null replacement is treated as empty. Token IDs that are not a
    valid encoding of a text produce nulls.
    """
    edit_udf = _make_tokenizer_udf(
        docs, vocabulary, _edit, "token_ids array<int>, n_tokens long"
    )
    return with_struct_fields(
        docs,
        edit_udf(
            "token_ids",
            start.cast("long"),
            end.cast("long"),
            replacement.cast("string"),
        ),
    )


def append(docs: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Apply an ``edit`` that appends ``suffix`` to the text."""
    return edit(docs, vocabulary, F.lit(None), F.lit(None), suffix)


def _make_tokenizer_udf(
    docs: DataFrame, vocabulary: Vocabulary, func: Callable, result_type: str
) -> Callable[..., Column]:
    spark = docs.sparkSession
    return make_batch_udf(
        spark, partial(func, spark.sparkContext.broadcast(vocabulary)), result_type
    )


def _encoded(vocabulary: Broadcast, texts: pa.Array) -> Iterator[np.ndarray]:
    byte_lengths = pc.binary_length(texts).to_numpy()
    batch_bounds = (
        run_bounds(byte_lengths.cumsum() // _ENCODE_BATCH_BYTES) if len(texts) else []
    )
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        yield from vocabulary.value.tokenizer.encode(texts[start:stop].to_pylist())


def _encode(vocabulary: Broadcast, texts: pa.Array) -> Iterator[tuple]:
    return ((ids, len(ids)) for ids in _encoded(vocabulary, texts))


def _count(vocabulary: Broadcast, texts: pa.Array) -> Iterator[tuple]:
    return ((len(ids),) for ids in _encoded(vocabulary, texts))


def _round_trip(vocabulary: Broadcast, texts: pa.Array) -> Iterator[tuple]:
    tokenizer = vocabulary.value.tokenizer
    return (
        (ids, len(ids), ids.tobytes(), tokenizer.decode(ids))
        for ids in _encoded(vocabulary, texts)
    )


def _id_arrays(lists: pa.Array) -> Iterator[np.ndarray | None]:
    return (
        ids.values.to_numpy() if ids.is_valid and not ids.values.null_count else None
        for ids in lists
    )


def _decode(vocabulary: Broadcast, lists: pa.Array) -> Iterator[bytes | None]:
    for ids in _id_arrays(lists):
        try:
            yield None if ids is None else vocabulary.value.tokenizer.decode(ids)
        except LookupError:
            yield None


def _edit(
    vocabulary: Broadcast, lists: pa.Array, *changes: pa.Array
) -> Iterator[tuple]:
    for ids, start, end, replacement in zip(
        _id_arrays(lists), *(column.to_pylist() for column in changes)
    ):
        try:
            ids = (
                None
                if ids is None
                else vocabulary.value.tokenizer.edit(ids, start, end, replacement or "")
            )
        except (LookupError, UnicodeDecodeError):
            ids = None
        yield ids, None if ids is None else len(ids)
