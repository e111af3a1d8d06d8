"""Task-local b-bit minwise hashing (Li and Koenig, 2010) with LSH banding."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np

from tenderlens.llm.arrays import sizes_to_offsets, splitmix64

PERMUTATIONS = 256

# False negative rate for a pair exactly at the threshold. It applies separately to banding (no
# shared band) and to estimation (estimate too low). Both rates drop sharply as similarity rises.
MISS_RATE = 1e-6


class MinHash:
    """MinHash sketches for finding pairs of sets whose Jaccard similarity meets a threshold."""

    def __init__(self, threshold: float, bits: int):
        if not 0.1 <= threshold <= 1 or not 1 <= bits <= 16:
            raise ValueError("threshold must be from 0.1 to 1 and bits from 1 to 16")
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.bits = bits
        self.rows, self.bands = next(
            (rows, bands)
            for rows in range(PERMUTATIONS, 0, -1)
            for bands in range(1, PERMUTATIONS // rows + 1)
            if (1 - threshold**rows) ** bands <= MISS_RATE
        )
        match_prob = threshold + (1 - threshold) * 0.5**bits
        binomial_pmf = (
            comb(PERMUTATIONS, n)
            * match_prob**n
            * (1 - match_prob) ** (PERMUTATIONS - n)
            for n in range(PERMUTATIONS + 1)
        )
        min_matches = sum(tail <= MISS_RATE for tail in accumulate(binomial_pmf))
        self.least_estimate = self._corrected(min_matches)
        self._salts = splitmix64(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64))

    def sketch(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the band keys and a packed signature for each non-empty set of 64-bit hashes.

        A signature stores one bit plane of `PERMUTATIONS` bits for each low bit of the min-hashes.
        """
        hashes = np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.uint32) | 1
        starts = sizes_to_offsets([len(values) for values in sets])[:-1]
        min_hashes = np.empty((len(sets), PERMUTATIONS), np.uint64)
        permuted = np.empty_like(hashes)
        for column, multiplier in enumerate(self._salts.astype(np.uint32) | 1):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[:, column] = np.minimum.reduceat(permuted, starts)
        # A product's low bits depend on only a few input bits. Remix so they depend on all of them.
        min_hashes = splitmix64(min_hashes + self._salts)

        banded = min_hashes[:, : self.bands * self.rows].reshape(
            len(sets), self.bands, self.rows
        )
        planes = [
            np.packbits(min_hashes >> bit & 1, axis=1) for bit in range(self.bits)
        ]
        return banded.sum(axis=2).view(np.int64), np.hstack(planes).view(np.int64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each candidate, corrected for random collisions."""
        planes = (
            (signature ^ candidates)
            .view(np.uint64)
            .reshape(-1, self.bits, PERMUTATIONS // 64)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(PERMUTATIONS - n_mismatches)

    def reaches(self, intersection_size, union_size):
        """Check whether the exact similarity meets the threshold. Accepts scalars, arrays or Columns."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _corrected(self, n_matches):
        collision_prob = 0.5**self.bits
        return (n_matches / PERMUTATIONS - collision_prob) / (1 - collision_prob)
