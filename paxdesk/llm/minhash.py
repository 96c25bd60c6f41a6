"""Task-local computation and comparison of b-bit MinHash signatures of word shingles (Li and König, 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from paxdesk.domain import SEED
from paxdesk.llm.tasks import run_bounds, mix64

_SHINGLE_BATCH_SIZE = 512
# Margin in standard deviations. A pair at the threshold is underestimated by this much only a few times in a million.
_ESTIMATE_MARGIN = 5.0


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) parameters and operations for comparing texts.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or all its words as one shingle if it is shorter. Two texts are near duplicates if their
    Jaccard similarity is at least ``percent`` percent. A signature keeps the low ``bits`` of each of the ``hashes``
    minima. Bands are as selective as possible while the false negative rate at the threshold is at most ``miss_chance``.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    miss_chance: float = 1e-5
    seed: int = SEED

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and 0 < self.bits <= 32
        ):
            raise ValueError(
                "percent must be from 1 to 100, shingle_words positive and bits from 1 to 32"
            )
        if self.hashes < 64 or self.hashes % 64:
            raise ValueError("hashes must be a positive multiple of 64")

    @cached_property
    def band_rows(self) -> int:
        """The number of MinHash values per LSH band."""
        false_negative_rates = {
            rows: (1 - (self.percent / 100) ** rows) ** (self.hashes // rows)
            for rows in range(1, 65)
        }
        return max(
            (
                rows
                for rows, rate in false_negative_rates.items()
                if rate <= self.miss_chance
            ),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return self.percent / 100 - _ESTIMATE_MARGIN * stddev

    def shingles(self, words: list[bytes]) -> zip:
        """Return the shingles of a text tokenised by ``words_of``, as tuples, including duplicates."""
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes. ``words`` must not be empty."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = hashes[:-1] * self._multipliers[0] + word_hashes[offset:]
        hashes = np.sort(mix64(hashes))
        return hashes[run_bounds(hashes)[:-1]]

    def sketch(self, words: list[bytes]) -> tuple[int, np.ndarray, bytes]:
        """Return the shingle set size, the bucket for each band and the packed signature. ``words`` must not be empty."""
        hashes = self.shingle_hashes(words)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        hashes32 = hashes.astype(np.uint32) | 1
        permutations = self._multipliers.astype(np.uint32)
        minima = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (
                    hashes32[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
                ).min(axis=0),
                out=minima,
            )
        # Mixing makes the low bits of different minima independent of each other.
        minima = mix64(minima + self._multipliers)

        buckets = (
            minima[: self.hashes - self.hashes % self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        bit_planes = minima >> np.arange(self.bits, dtype=np.uint64)[
            :, None
        ] & np.uint64(1)
        return (
            len(hashes),
            buckets.view(np.int64),
            np.packbits(bit_planes.astype(np.uint8)).tobytes(),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from uint64-packed signatures, correcting for random low-bit collisions."""
        bit_planes = (left ^ right).reshape(len(left), self.bits, self.hashes // 64)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / (self.hashes * (1 - 2.0**-self.bits))

    def linked(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            0, 1 << 64, self.hashes, np.uint64
        ) | np.uint64(1)


def words_of(data: bytes) -> list[bytes]:
    """Lowercase a UTF-8 text and split it into words. ``bytes`` methods handle only ASCII case and whitespace."""
    return data.lower().split()
