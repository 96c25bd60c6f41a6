"""Task-local suffix array routines: assign the suffixes of a byte string to buckets and sort each bucket."""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from paxdesk.llm.tasks import run_bounds

_WORD_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 17
_POSITION_MASK = np.uint64((1 << 24) - 1)
# 2^64 divided by the golden ratio, an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_bytes(window: int) -> int:
    """Return the anchor length: the largest power of two up to a third of the window, and at least 1."""
    return 1 << max(1, window // 3).bit_length() - 1


def split_fragments(data: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Split ``data`` into overlapping fragments so that each window belongs to exactly one fragment.

    A window's anchor is its minimizer: the q-gram with the smallest hash, leftmost on ties. Equal windows therefore
    have equal anchors regardless of position. A fragment spans consecutive windows that share an anchor. Yields the
    columns bucket (anchor hash), content (fragment hash), start, length, anchor (offset within the fragment) and copies.
    Periodic text produces runs of identical fragments, which are run-length encoded with the count in ``copies``.
    """
    anchor_width = anchor_bytes(window)
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        hashes = _gram_hashes(chunk, anchor_width)
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            window - anchor_width + 1,
        )
        bounds = run_bounds(minimizers)
        starts, ends = bounds[:-1], bounds[1:] + (window - 1)
        content_hashes = [
            xxh3_64_intdigest(chunk[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        content_hashes = np.array(content_hashes, np.uint64).view(np.int64)

        runs = run_bounds(content_hashes)
        starts, ends, content_hashes = (
            starts[runs[:-1]],
            ends[runs[:-1]],
            content_hashes[runs[:-1]],
        )
        anchor_positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        buckets = hashes[anchor_positions].view(np.int64)
        yield buckets, content_hashes, starts + offset, ends - starts, anchor_positions - starts, runs[
            1:
        ] - runs[
            :-1
        ]


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Sort the suffixes of ``data`` by their first ``depth`` bytes using bucket-pointer refinement.

    Returns, for each suffix, the 1-based start position of its bucket in the suffix array. Suffixes of at least
    ``depth`` bytes share a pointer if and only if those bytes are equal.

    Suffixes are initially bucketed by their leading q-gram. A bucket whose suffixes share ``sorted_depth`` bytes is
    refined by sorting on the pointers ``sorted_depth`` bytes ahead. Those are already refined to the same depth, so
    each step doubles the depth without rereading the text. Singleton buckets are skipped in later steps.
    """
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = np.arange(len(data))
    ranks = np.arange(1, len(data) + 1)
    sorted_depth = min(_WORD_BYTES, depth)
    sort_keys = _leading_bytes(data, sorted_depth)
    sort_kind = "quicksort"
    while len(suffixes):
        order = np.argsort(sort_keys, kind=sort_kind)
        suffixes = suffixes[order]
        bounds = run_bounds(sort_keys[order])
        bucket_sizes = np.diff(bounds)
        pointers[suffixes] = np.repeat(ranks[bounds[:-1]], bucket_sizes)
        if sorted_depth == depth:
            break
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[is_tied]
        ranks = ranks[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        # The buckets are already in order, so a merge-based sort is faster.
        sort_keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        sort_kind = "stable"
        sorted_depth += offset
    return pointers[: len(data)]


def repeated_spans(
    fragments: list[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, start and end of each run of repeated windows, weighting fragments by ``copies``."""
    window_counts = np.array([len(fragment) - window + 1 for fragment in fragments])
    fragment_indices = np.repeat(np.arange(len(fragments)), window_counts)
    window_indices = np.arange(len(fragment_indices))
    buckets = bucket_pointers(b"".join(fragments), window)[
        window_indices + fragment_indices * (window - 1)
    ]
    repeated_indices = np.flatnonzero(
        np.bincount(buckets, copies[fragment_indices])[buckets] > 1
    )
    if not len(repeated_indices):
        return repeated_indices, repeated_indices, repeated_indices
    fragment_indices, starts = (
        fragment_indices[repeated_indices],
        (window_indices - (np.cumsum(window_counts) - window_counts)[fragment_indices])[
            repeated_indices
        ],
    )
    runs = run_bounds(
        repeated_indices - np.arange(len(repeated_indices)) + fragment_indices
    )
    return fragment_indices[runs[:-1]], starts[runs[:-1]], starts[runs[1:] - 1] + window


def _leading_bytes(data: bytes, width: int) -> np.ndarray:
    """Pack the ``width`` bytes starting at each position into an integer, zero-padding past the end."""
    words = np.ndarray(
        len(data), ">u8", data + bytes(_WORD_BYTES), strides=(1,)
    ).astype(np.uint64)
    return (
        words if width == _WORD_BYTES else words >> np.uint64(8 * (_WORD_BYTES - width))
    )


def _gram_hashes(data: bytes, width: int) -> np.ndarray:
    current_width = min(_WORD_BYTES, width)
    hashes = (
        _leading_bytes(data, current_width)[: len(data) - current_width + 1]
        * _MULTIPLIER
    )
    while current_width < width:
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-current_width] * _MULTIPLIER + hashes[current_width:]
        current_width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
