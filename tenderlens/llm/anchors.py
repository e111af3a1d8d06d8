"""Split texts into fragments so that identical windows fall into fragments with the same anchor.

The *anchor* of a window is its fixed-size, shorter substring with the smallest hash (a minimizer;
Roberts et al., 2004). Adjacent windows usually share an anchor, and consecutive windows with the
same anchor form a *fragment*. Every window belongs to exactly one fragment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tenderlens.llm.arrays import (
    sizes_to_offsets,
    merge_intervals,
    concat_ranges,
    run_offsets,
)
from tenderlens.llm.suffix_sort import PolynomialHash

# Windows are scanned in blocks that fit in the CPU cache.
BLOCK_WINDOWS = 1 << 15

# Sentinel `anchor_at` for a span that repeats within its own text and so needs no anchor.
SELF_REPEAT = -1


class Fragments(NamedTuple):
    """Parallel arrays of text index, start offset, size, anchor hash and anchor offset."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray


class Fragmenter:
    """Finds the fragments for windows of `length` bytes and anchors of `anchor_size` bytes."""

    def __init__(self, length: int, anchor_size: int):
        self._length = length
        self._anchor_size = anchor_size
        self._hash = PolynomialHash(BLOCK_WINDOWS + length)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Fragments:
        """Return the fragments of all texts. A periodic span of any length yields only a few."""
        parts = [Fragments(*np.zeros((5, 0), np.int64))]
        for block_start in range(0, len(data) - self._length + 1, BLOCK_WINDOWS):
            parts.extend(
                _merge_self_repeats(
                    data, offsets, self._scan(data, offsets, block_start)
                )
            )
        fragments = Fragments(*map(np.concatenate, zip(*parts)))
        return fragments._replace(start=fragments.start - offsets[fragments.text])

    def _scan(
        self, data: np.ndarray, offsets: np.ndarray, block_start: int
    ) -> Fragments:
        length = self._length
        anchor_size = self._anchor_size
        prefixes = self._hash.prefixes(
            data[block_start : block_start + BLOCK_WINDOWS + length - 1]
        )
        hashes = self._hash.between(
            prefixes, slice(len(prefixes) - anchor_size), slice(anchor_size, None)
        )
        # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
        sort_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, length - anchor_size + 1)
        runs = run_offsets(minimizers)
        anchor_pos = minimizers[runs[:-1]].astype(np.uint32).astype(np.int64)

        text_idx = np.searchsorted(offsets, block_start + anchor_pos, "right") - 1
        start = np.maximum(block_start + runs[:-1], offsets[text_idx])
        end = np.minimum(block_start + runs[1:] + length - 1, offsets[text_idx + 1])
        fields = (
            text_idx,
            start,
            end - start,
            hashes[anchor_pos].view(np.int64),
            block_start + anchor_pos - start,
        )
        return Fragments(*(values[end - start >= length] for values in fields))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _merge_self_repeats(
    data: np.ndarray, offsets: np.ndarray, fragments: Fragments
) -> Iterator[Fragments]:
    """Replace fragments that duplicate an earlier span of the same text with the union of both.

    The first occurrence of each window remains in a fragment and represents its duplicates.
    """
    order = np.lexsort((fragments.anchor, fragments.text))
    is_candidate = (np.diff(fragments.anchor[order]) == 0) & (
        np.diff(fragments.text[order]) == 0
    )
    shift = np.diff((fragments.start + fragments.anchor_at)[order])
    is_candidate &= (fragments.start - offsets[fragments.text])[order[1:]] >= shift
    if not is_candidate.any():
        yield fragments
        return
    repeat_idx, shift = order[1:][is_candidate], shift[is_candidate]
    positions = concat_ranges(fragments.start[repeat_idx], fragments.size[repeat_idx])
    bytes_match = (
        data[positions]
        == data[positions - np.repeat(shift, fragments.size[repeat_idx])]
    )
    is_repeat = np.logical_and.reduceat(
        bytes_match, sizes_to_offsets(fragments.size[repeat_idx])[:-1]
    )
    repeat_idx, shift = repeat_idx[is_repeat], shift[is_repeat]
    yield Fragments(*(np.delete(values, repeat_idx) for values in fragments))

    starts = np.concatenate(
        [fragments.start[repeat_idx], fragments.start[repeat_idx] - shift]
    )
    # Use inclusive ends so that spans from adjacent texts are not merged.
    starts, inclusive_ends = merge_intervals(
        starts, starts + np.tile(fragments.size[repeat_idx], 2) - 1
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    sentinels = np.full(len(starts), SELF_REPEAT)
    yield Fragments(text_idx, starts, inclusive_ends + 1 - starts, sentinels, sentinels)
