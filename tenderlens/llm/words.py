"""Executor-side word processing. Most words repeat, so they are deduplicated in Arrow first."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlens.llm.arrays import sizes_to_offsets, flatten_lists

# Each `WordCoder` call scans its whole cache, so pass this much text per call to amortize the cost.
CODER_SLICE_BYTES = 4 << 20
MEMO_BYTES = 12 << 20

_ENTRY_BYTES = 8
_NEW_WORDS_AT_ONCE = 4096
_CODES = pa.list_(pa.int32())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the offsets of each text."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), sizes_to_offsets(is_non_empty)[offsets]


def factorize_words(words: pa.Array) -> tuple[list, np.ndarray]:
    """Return the distinct words and each input word's index into that list."""
    encoded = words.dictionary_encode()
    return _as_list(encoded.dictionary), encoded.indices.to_numpy()


class WordCoder:
    """Maps each word to integer codes using `encode`, caching the results.

    The cache evicts the least recently used words. It affects performance only.
    """

    def __init__(self, encode: Callable[[list], Iterable[Sequence[int]]]):
        self._encode = encode
        self._words = pa.nulls(0)
        self._codes = pa.array([], _CODES)

    def __call__(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened codes and `offsets` remapped from word to code positions."""
        dict_encoded = pa.concat_arrays(
            [words, self._words.cast(words.type)]
        ).dictionary_encode()
        by_recency = dict_encoded.dictionary
        word_indices, cached_indices = np.split(
            dict_encoded.indices.to_numpy(), [len(words)]
        )
        code_indices = np.full(len(by_recency), -1)
        code_indices[cached_indices] = np.arange(len(cached_indices))
        misses = np.flatnonzero(code_indices < 0)
        code_indices[misses] = np.arange(len(cached_indices), len(code_indices))
        codes = pa.concat_arrays(
            [self._codes, *self._encoded(by_recency.take(misses))]
        ).take(code_indices)

        entry_sizes = pc.binary_length(by_recency).to_numpy() + _ENTRY_BYTES
        n_retained = np.searchsorted(np.cumsum(entry_sizes), MEMO_BYTES)
        self._words, self._codes = by_recency[:n_retained], codes[:n_retained]
        flat_codes, word_offsets = flatten_lists(codes.take(word_indices))
        return flat_codes.to_numpy(), word_offsets[offsets]

    def _encoded(self, words: pa.Array) -> Iterable[pa.Array]:
        for start in range(0, len(words), _NEW_WORDS_AT_ONCE):
            yield pa.array(
                self._encode(_as_list(words.slice(start, _NEW_WORDS_AT_ONCE))), _CODES
            )


def _as_list(words: pa.Array) -> list:
    return words.to_numpy(zero_copy_only=False).tolist()
