"""Compute the set of word shingles for each text, locally within a task.

Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is `width` consecutive words;
a text with fewer words yields a single shingle containing all of them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tenderlens.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from tenderlens.llm.words import factorize_words, split_words

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes that are consistent across tasks."""
    words, offsets = split_words(pc.ascii_lower(texts))
    vocab, word_ids = factorize_words(words.cast(pa.binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    values, offsets = _combine_shingle_codes(
        hashes[word_ids],
        offsets,
        width,
        lambda acc, word: acc * _HASH_MULTIPLIER + word,
    )
    return _distinct_per_row(splitmix64(values), offsets)


def numbered_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as small, sorted, collision-free integer ids."""
    words, offsets = split_words(pc.ascii_lower(texts))
    word_ids = _dictionary_encode(words) + 1
    radix = len(words) + 1
    return _distinct_per_row(
        *_combine_shingle_codes(
            word_ids,
            offsets,
            width,
            lambda acc, word: _dictionary_encode(acc * radix + word),
        )
    )


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _combine_shingle_codes(
    codes: np.ndarray, offsets: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the word codes of each shingle. Short texts are zero-padded."""
    word_counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], codes.dtype)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = codes
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    shingle_starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    values = padded[shingle_starts]
    for shift in range(1, width):
        values = combine(values, padded[shift:][shingle_starts])
    return values, sizes_to_offsets(shingle_counts)


def _distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_rows = (
        np.sort(values[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return [row[run_offsets(row)[:-1]] for row in sorted_rows]
