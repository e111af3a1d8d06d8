"""Pre-tokenization for byte-level BPE, run inside a task. Merges never cross pre-token boundaries.

Uses character classes, vectorized over a batch of texts, to match the splits of the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?LETTER+| ?NUMBER+| ?OTHER+|SPACE+(?!NON_SPACE)|SPACE+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlens.llm.arrays import to_binary_array, flatten_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# The characters with Unicode's White_Space property.
_WHITE_SPACE = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class Pretokenizer:
    """Splits texts into pre-tokens. Each occurrence of a special token is its own pre-token."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = _character_classes()

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a binary array of all pre-tokens, and each text's offsets into that array."""
        data, text_offsets = flatten_bytes(texts)
        char_offsets = _character_offsets(data)
        split_offsets = char_offsets[
            self._cuts(
                data.tobytes().decode(), np.searchsorted(char_offsets, text_offsets)
            )
        ]
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, text_offsets
        )

    def _cuts(self, text: str, text_offsets: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classes.take(code_points)
        matches = (
            self._special.finditer(text, *span)
            for span in pairwise(text_offsets.tolist())
        )
        special_spans = [
            match.span() for text_matches in matches for match in text_matches
        ]
        is_hard_boundary = np.zeros(len(text) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True

        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_split[:-2] |= is_last_space
        is_split[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        for start, end in (match.span() for match in _CONTRACTION.finditer(text)):
            if is_split[start] and not is_hard_boundary[start + 1 : end].any():
                is_split[start + 1], is_split[end] = False, True
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split)


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    alphabet = code_points.tobytes().decode("utf-32-le", errors="replace")
    data = np.frombuffer(alphabet.encode(), np.uint8)
    characters = to_binary_array(data, _character_offsets(data)).cast(pa.large_string())
    classes = np.full(len(code_points), _OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[[match.start() for match in _WHITE_SPACE.finditer(alphabet)]] = _SPACE
    return classes
