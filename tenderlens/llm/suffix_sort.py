"""Sort suffixes with hash-based comparisons and use the order to find repeated substrings.

All operations run locally within a task and are vectorized across suffixes.
"""

from typing import NamedTuple

import numpy as np

from tenderlens.llm.arrays import sizes_to_offsets, owners, concat_ranges, run_offsets

_BASE = 0xD6E8FEB86659FD93


class PolynomialHash:
    """Polynomial hashing modulo 2**64 for substrings of up to `size` bytes, using prefix sums."""

    def __init__(self, size: int):
        self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self._inverses = (
            np.cumprod(np.full(size + 1, pow(_BASE, -1, 1 << 64), np.uint64)) * _BASE
        )

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix, starting with the empty prefix."""
        return np.cumulative_sum(data * self._powers[: len(data)], include_initial=True)

    def between(self, prefix_hashes: np.ndarray, starts, ends) -> np.ndarray:
        """Hash the substrings from `starts` to `ends`, given as index arrays or slices."""
        return (prefix_hashes[ends] - prefix_hashes[starts]) * self._inverses[starts]


class SuffixArray(NamedTuple):
    """Suffix indices in sorted `order`, with their longest common prefix (LCP) array.

    `common` holds the number of leading bytes that each suffix shares with the next.
    """

    order: np.ndarray
    common: np.ndarray


class _Suffixes:
    """Compares the strings `data[start:end]` in logarithmic time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self._data = data
        self._starts = starts
        self._sizes = ends - starts
        self._hash = PolynomialHash(len(data))
        self._prefixes = self._hash.prefixes(data)

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find the LCP length by binary search. A hash collision can only overestimate it."""
        max_length = np.minimum(self._sizes[left], self._sizes[right])
        starts = self._starts[left], self._starts[right]
        length = np.zeros_like(max_length)
        for bit in reversed(range(int(max_length.max(initial=0)).bit_length())):
            candidate = np.minimum(length + (1 << bit), max_length)
            left_hash, right_hash = (
                self._hash.between(self._prefixes, start, start + candidate)
                for start in starts
            )
            length = np.where(left_hash == right_hash, candidate, length)
        return length

    def compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare the first byte after the common prefix; return negative, zero or positive."""
        return self._byte(left, lcp) - self._byte(right, lcp)

    def agree(self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> bool:
        """Return whether all pairs of prefixes of the given lengths match byte for byte."""
        left_bytes, right_bytes = (
            self._data[concat_ranges(self._starts[side], lengths)]
            for side in (left, right)
        )
        return np.array_equal(left_bytes, right_bytes)

    def _byte(self, suffixes: np.ndarray, depth: np.ndarray) -> np.ndarray:
        values = self._data.take(self._starts[suffixes] + depth, mode="clip").astype(
            np.int16
        )
        return np.where(depth < self._sizes[suffixes], values, -1)


class _VerifiedSuffixes(_Suffixes):
    """Fallback for hash collisions that verifies every LCP length against the bytes."""

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = super().extension(left, right)
        pair_idx = owners(sizes_to_offsets(lengths))
        depth = concat_ranges(np.zeros_like(lengths), lengths)
        is_mismatch = self._byte(left[pair_idx], depth) != self._byte(
            right[pair_idx], depth
        )
        np.minimum.at(lengths, pair_idx[is_mismatch], depth[is_mismatch])
        return lengths


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group_offsets: np.ndarray
) -> SuffixArray:
    """Sort the strings `data[start:end]` within each group delimited by `group_offsets`.

    Adjacent suffixes are checked byte for byte, which validates the entire order. After a hash
    collision the sort is retried with every comparison verified. `common` is -1 at a group's end.
    """
    non_last_idx = np.flatnonzero(np.diff(owners(group_offsets)) == 0)
    for suffixes_cls in (_Suffixes, _VerifiedSuffixes):
        suffixes = suffixes_cls(data, starts, ends)
        order = _merge_sort(suffixes, group_offsets)
        pairs = order[non_last_idx], order[non_last_idx + 1]
        lengths = suffixes.extension(*pairs)
        if (
            suffixes.agree(*pairs, lengths)
            and (suffixes.compare(*pairs, lengths) <= 0).all()
        ):
            break
    lcp = np.full(len(order), -1)
    lcp[non_last_idx] = lengths
    return SuffixArray(order, lcp)


def _merge_sort(suffixes: _Suffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, ranking each suffix in its sibling run by binary search."""
    group_idx = owners(group_offsets)
    group_start = group_offsets[group_idx]
    group_size = np.diff(group_offsets)[group_idx]
    order = np.arange(len(group_idx))
    position = order - group_start
    width = 1
    while len(
        merge_idx := np.flatnonzero((position // width ^ 1) * width < group_size)
    ):
        run, index = np.divmod(position[merge_idx], width)
        sibling_start = group_start[merge_idx] + (run ^ 1) * width
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, (group_start + group_size)[merge_idx])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            pairs = order[middle], order[merge_idx[active]]
            # Keep the sort stable: on ties, the suffix from the left run comes first.
            is_before = (
                suffixes.compare(*pairs, suffixes.extension(*pairs)) < run[active] % 2
            )
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        order[
            group_start[merge_idx] + (run & ~1) * width + index + low - sibling_start
        ] = order[merge_idx]
        width *= 2
    return order


def repeat_extents(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    group_offsets: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return how far each fragment matches another in its group, before and after its anchor.

    Fragments are aligned at their anchors, and only matches of at least `length` bytes count. The
    third array is a deduplication mask that selects one fragment from each set of identical ones.

    Fragments that share bytes before the anchor are adjacent when sorted backwards. Among those,
    the longest match after the anchor is with an adjacent fragment in forward order. Only adjacent
    fragments therefore need to be compared, regardless of group size.
    """
    starts, ends = offsets[:-1], offsets[1:]
    forward = sort_suffixes(data, anchors, ends, group_offsets)
    backward = sort_suffixes(
        data[::-1].copy(), len(data) - anchors, len(data) - starts, group_offsets
    )
    forward_rank = np.argsort(forward.order)
    before, after = np.zeros((2, len(anchors)), np.int64)
    is_distinct = np.ones(len(anchors), bool)

    fragments, lcp = backward
    while (has_next := lcp >= 0).any():
        has_prev = np.roll(has_next, 1)
        in_run = has_next | has_prev
        fragments = fragments[in_run]
        lcp = lcp[in_run]
        has_prev = has_prev[in_run]
        run = np.cumsum(~has_prev) - 1
        masked_lcp = np.where(lcp >= 0, lcp, len(data))
        left_length = np.minimum.reduceat(masked_lcp, np.flatnonzero(~has_prev))[run]

        ranks = forward_rank[fragments][np.lexsort((forward_rank[fragments], run))]
        right_length = np.minimum.reduceat(forward.common, ranks)
        matches = np.flatnonzero((lcp >= 0) & (left_length + right_length >= length))
        pair = forward.order[ranks[matches]], forward.order[ranks[matches + 1]]
        for side in pair:
            before[side] = np.maximum(before[side], left_length[matches])
            after[side] = np.maximum(after[side], right_length[matches])
        max_size = np.maximum(*(ends[side] - starts[side] for side in pair))
        is_distinct[pair[1][(left_length + right_length)[matches] == max_size]] = False
        lcp = np.where(lcp > left_length, lcp, -1)
    return before, after, is_distinct
