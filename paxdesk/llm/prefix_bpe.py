"""Byte-level BPE using dynamic programming over prefixes (Berglund and van der Merwe, 2023).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its own, yields the
same two tokens. Dropping the last token of an encoding therefore gives the encoding of a shorter prefix, and each
prefix has exactly one last token that is compatible with the preceding token. A table of these last tokens represents
the encodings of all prefixes at once, and stays valid when the input is extended or truncated.
"""

import struct
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

# Pre-tokenization pattern the rank files were trained with: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. The tiktoken library splits them as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

ID_TYPE = np.dtype("<i4")

_LATER_RANGES = "".join(
    "-".join(chr(int(end, 16)) for end in span.split("-"))
    for span in _AFTER_UNICODE_16.split()
)
_PIECES = regex.compile(
    regex.sub(r"\\p\{.\}", rf"[\g<0>--[{_LATER_RANGES}]]", SPLIT_PATTERN),
    regex.VERSION1,
)
_ASCII_PIECES = regex.compile(SPLIT_PATTERN.encode())
_PIECE_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 17
_START = -1
_NO_MERGE = 1 << 31


class Tokenizer:
    """A BPE tokenizer backed by a rank table, in which a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Caching a bound method would form a reference cycle, so a reused worker would retain finished jobs' tables.
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, ranks, self.tokens)
        )
        self._by_id = pa.array(
            [self.tokens.get(rank) for rank in range(max(self.tokens) + 1)],
            pa.large_binary(),
        )
        self._known_pieces: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text as token ids. Texts are split into words, and each distinct word is encoded once."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        offsets, packed = _offsets_and_bytes(
            self._encode_words(words.dictionary.to_pylist()).take(words.indices)
        )
        ids = np.frombuffer(packed, ID_TYPE)
        bounds = offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize
        return [ids[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Raise ``LookupError`` for an unknown id."""
        return self._spell(ids)[1]

    def edit(
        self, ids: np.ndarray, start: int | None, end: int | None, replacement: str
    ) -> np.ndarray:
        """Return the ids after replacing the characters from ``start`` to ``end``; None means the end of the text.

        Only the words affected by the edit are re-encoded.
        """
        token_offsets, data = self._spell(ids)
        text = data.decode()
        start = len(text) if start is None else max(start, 0)
        start, end = (
            len(text[:index].encode())
            for index in (start, len(text) if end is None else max(start, end))
        )
        splits = np.flatnonzero(_word_starts(data))
        left = splits[splits < start].max(initial=0)
        right = splits[splits > end].min(initial=len(data))
        prefix_end, suffix_start = np.searchsorted(token_offsets, [left, right])
        edited_bytes = data[left:start] + replacement.encode() + data[end:right]
        return np.concatenate(
            [ids[:prefix_end], *self.encode([edited_bytes]), ids[suffix_start:]]
        )

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        tokens = self._by_id.take(ids)
        if tokens.null_count:
            raise LookupError("An id is not in the vocabulary")
        return _offsets_and_bytes(tokens)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Return the token ids of each word, packed into bytes."""
        if len(self._known_pieces) > _PIECE_CACHE_SIZE:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            self._known_pieces = dict(
                islice(self._known_pieces.items(), _PIECE_CACHE_SIZE * 3 // 4)
            )
        cache = self._known_pieces
        misses = {word: split_pieces(word) for word in words if word not in cache}
        # Sorting lets each piece reuse the table entries for the prefix it shares with the previous piece.
        table = PrefixTable(self)
        for piece in sorted(
            {
                piece
                for pieces in misses.values()
                for piece in pieces
                if piece not in cache
            }
        ):
            ids = (
                [self.ranks[piece]]
                if piece in self.ranks
                else table.move_to(piece).ids()
            )
            cache[piece] = struct.pack(f"<{len(ids)}i", *ids)
        return pa.array(
            [
                cache.get(word) or b"".join(map(cache.get, misses[word]))
                for word in words
            ],
            pa.large_binary(),
        )


class PrefixTable:
    """A dynamic programming table holding the last token of the encoding of each prefix of a piece."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._data = b""
        self._last = [_START]

    def move_to(self, data: bytes) -> "PrefixTable":
        """Update the table for ``data``, reusing the entries for its common prefix with the current bytes."""
        prefix_len = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_len += 1
        last_tokens = self._last
        get_rank = self._tokenizer.ranks.get
        is_valid_pair = self._tokenizer.may_follow
        del last_tokens[prefix_len + 1 :]
        for end in range(prefix_len + 1, len(data) + 1):
            start = end - 1
            while (rank := get_rank(data[start:end])) is None or not is_valid_pair(
                last_tokens[start], rank
            ):
                start -= 1
            last_tokens.append(rank)
        self._data = data
        return self

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the first ``length`` bytes (all by default) by backtracking through the table."""
        end = len(self._data) if length is None else length
        ids = []
        tokens = self._tokenizer.tokens
        while end:
            ids.append(rank := self._last[end])
            end -= len(tokens[rank])
        return ids[::-1]


def split_pieces(data: bytes) -> list[bytes]:
    """Pre-tokenize UTF-8 text with ``SPLIT_PATTERN``, using the Unicode 16 letter and number categories."""
    if data.isascii():
        return _ASCII_PIECES.findall(data)
    return [piece.encode() for piece in _PIECES.findall(data.decode(errors="replace"))]


def _is_valid_token_pair(
    ranks: Mapping[bytes, int], tokens: Mapping[int, bytes], previous: int, rank: int
) -> bool:
    """Check whether BPE-merging both tokens' bytes, lowest rank and leftmost first, reproduces the same tokens."""
    expected = (
        [tokens[rank]] if previous == _START else [tokens[previous], tokens[rank]]
    )
    data = b"".join(expected)
    parts = [data[i : i + 1] for i in range(len(data))]
    merge_ranks = [ranks.get(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)]
    while (min_rank := min(merge_ranks, default=_NO_MERGE)) != _NO_MERGE:
        i = merge_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del merge_ranks[i]
        if i > 0:
            merge_ranks[i - 1] = ranks.get(parts[i - 1] + parts[i], _NO_MERGE)
        if i < len(merge_ranks):
            merge_ranks[i] = ranks.get(parts[i] + parts[i + 1], _NO_MERGE)
    return parts == expected


def _word_starts(data: bytes) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow non-whitespace. No piece crosses these boundaries.

    Non-ASCII whitespace starts with byte C2 if it has two bytes, and with E1, E2 or E3 if it has three.
    """
    padded = np.frombuffer(bytes(3) + data + bytes(1), np.uint8)
    current, third_prev = padded[3:], padded[:-3]
    follows_word = (
        (padded[2:-1] > 0x20)
        & (padded[1:-2] != 0xC2)
        & ((third_prev < 0xE1) | (third_prev > 0xE3))
    )
    return follows_word & ((current == 0x20) | (current == 0x0A))


def _offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, bytes]:
    """Return the value offsets and concatenated bytes of a newly built (unsliced) Arrow array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return offsets, data_buffer[: offsets[-1]].to_pybytes()
