"""Executor-side tokenization with the `tokenizers` library, using a per-word cache."""

import os
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tenderlens.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes
from tenderlens.llm.words import WordCoder, split_words

_PROBE_TEXT = " It's  12 o'clock,\tNAÏVE\r\nReader. Go !\n"
_WORDS_PER_CALL = 64


class WordEncoder:
    """Tokenizes texts, per word if the tokenizer marks word ends and ignores case and spacing."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._code_words = None
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[list(vocabulary.values())] = [
                t.endswith(suffix) for t in vocabulary
            ]
            self._code_words = WordCoder(self._encode_words)
            if [self(pa.array([_PROBE_TEXT]))[0].tolist()] != self._encode(
                [_PROBE_TEXT]
            ):
                self._code_words = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets of each text."""
        if self._code_words:
            return self._code_words(*split_words(_normalize_texts(texts)))
        id_lists = self._encode(texts.fill_null("").to_pylist())
        return np.fromiter(chain(*id_lists), np.int32), sizes_to_offsets(
            list(map(len, id_lists))
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, batching lowercase alphabetic ones and splitting on end-of-word tokens."""
        is_lower = [word.isalpha() and word.islower() for word in words]
        lower, other = (
            [w for w, p in zip(words, is_lower) if p == flag] for flag in (True, False)
        )
        ids = list(
            chain(*self._encode(list(map(" ".join, batched(lower, _WORDS_PER_CALL)))))
        )
        ends = (np.flatnonzero(self._ends_word[ids]) + 1).tolist()
        if len(ends) != len(lower):
            return self._encode(words)
        id_iterators = iter(self._encode(other)), (
            ids[a:b] for a, b in pairwise([0, *ends])
        )
        return [next(id_iterators[flag]) for flag in is_lower]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize " Word." to " word ." and " Word," to " word ," (ASCII letters only)."""
    data, offsets = flatten_bytes(texts)
    is_lower = data - ord("a") < 26
    is_upper = data - ord("A") < 26
    data = data.copy()
    data[1:-1][(data[:-2] <= ord(" ")) & is_upper[1:-1] & is_lower[2:]] += ord(
        "a"
    ) - ord("A")
    punct_idx = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    spaced = np.insert(data, punct_idx, ord(" "))
    return to_binary_array(spaced, offsets + np.searchsorted(punct_idx, offsets)).view(
        pa.large_string()
    )
