"""Bin packing on a histogram of lengths. Its cost depends on the capacity, not the corpus size.

In descending order of length, each chunk is combined with one, two or three others that exactly
fill the remaining space. Chunks with no exact fit are then packed by best-fit decreasing.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of chunk lengths shared by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly `counts[length]` chunks per length from 1 to `capacity`.

    Exact fits can use up short chunks needed to pack the residual chunks efficiently. If that
    would require more sequences, fall back to best-fit decreasing for all chunks.
    """
    inventory = _ChunkInventory(counts, capacity)
    patterns = []
    residual = {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length]:
            if lengths := inventory.exact_filling(length):
                patterns.append(PackingPattern(lengths, inventory.consume(lengths)))
            else:
                residual[length] = inventory.consume((length,))
    plans = patterns + _best_fit_decreasing(residual, capacity), _best_fit_decreasing(
        counts, capacity
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


class _ChunkInventory:
    """Counts of unassigned chunks, with tables of the sums reachable by one to three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = {1: np.sign(self.counts)}
        for n_chunks in (2, 3):
            self._ways[n_chunks] = np.convolve(self._ways[n_chunks - 1], self._ways[1])[
                : capacity + 1
            ]

    def exact_filling(self, longest: int) -> tuple[int, ...] | None:
        """Return available lengths that start with `longest` and sum to the capacity, or None."""
        selected = []
        available = self.counts.copy()
        free_space = self.capacity
        while longest:
            selected.append(longest)
            available[longest] -= 1
            free_space -= longest
            for n_chunks in range(4):
                for rest in self._combinations(free_space, n_chunks):
                    if all(rest.count(length) <= available[length] for length in rest):
                        return (*selected, *rest)
            # Three chunks may not fill the free space: add one that takes at most half, and retry.
            longest = int(
                np.flatnonzero(available[: free_space // 2 + 1]).max(initial=0)
            )
        return None

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove this combination as many times as the inventory allows, and return that count."""
        required = Counter(lengths)
        repeats = int(
            min(self.counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self._forget(length)
        return repeats

    def _combinations(
        self, total: int, n_chunks: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending lengths summing to `total`, most balanced first to save short chunks."""
        if not n_chunks:
            yield from [()] * (total == 0)
        elif self._ways[n_chunks][total]:
            if n_chunks == 1:
                yield (total,)
                return
            first_lengths = np.arange(total // n_chunks, min_length - 1, -1)
            is_feasible = (self._ways[1][first_lengths] > 0) & (
                self._ways[n_chunks - 1][total - first_lengths] > 0
            )
            for first in first_lengths[is_feasible].tolist():
                for rest in self._combinations(total - first, n_chunks - 1, first):
                    yield first, *rest

    def _forget(self, length: int) -> None:
        """Remove this length, and the ordered pairs and triples using it, from the sum tables."""

        def shift_right(table: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(length, np.int64), table[:-length]])

        singles = self._ways[1].copy()
        pairs = self._ways[2].copy()
        self._ways[1][length] = 0
        self._ways[2] -= shift_right(singles + self._ways[1])
        self._ways[3] -= shift_right(
            pairs + 2 * self._ways[2] + shift_right(self._ways[1])
        )


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunks in bulk, longest first, to the fullest sequences with enough free space."""
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    by_free_space[capacity].append(PackingPattern((), sum(counts.values())))
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space.get(free_space)
            )
            lengths, repeats = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, n_sequences)
            )
            if n_sequences < repeats:
                by_free_space[free_space].append(
                    PackingPattern(lengths, repeats - n_sequences)
                )
            remaining -= n_sequences * per_sequence
    return [
        pattern
        for free_space in sorted(by_free_space)
        for pattern in by_free_space[free_space]
        if pattern.lengths
    ]
