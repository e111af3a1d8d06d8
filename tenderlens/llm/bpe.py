"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

`tokenizer_json` is the content of a `tokenizer.json` file. Rows are processed independently, so
there is no shuffle. All rows are preserved, including duplicates, and texts may have any length.
Output columns overwrite existing columns with the same names.
"""

import json
from heapq import heapify, heappop, heappush
from itertools import count, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    to_struct_array,
)
from tenderlens.llm.pretokenizer import Pretokenizer
from tenderlens.llm.udfs import apply_kernel, cache_per_worker, with_kernel_columns
from tenderlens.llm.words import CODER_SLICE_BYTES, WordCoder

# Bytes that map to their own code point in the vocabulary. The rest map to U+0100 and above.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_NO_SYMBOL = -1


def encode(docs_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add an `ids` column with the token IDs of `text`; empty for null or empty text.

    Special token strings in the text map to their IDs. No special tokens are added, and no
    truncation or padding is applied.
    """
    get_codec = cache_per_worker(
        docs_df.sparkSession, Codec, _validate_tokenizer(tokenizer_json)
    )
    text = F.make_valid_utf8("text")
    ids = apply_kernel(
        lambda texts: get_codec().encode(texts), text, "array<int>", CODER_SLICE_BYTES
    )
    return docs_df.withColumn("ids", ids)


def decode(docs_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`; empty for a null list.

    Null and unknown IDs are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    get_codec = cache_per_worker(
        docs_df.sparkSession, Codec, _validate_tokenizer(tokenizer_json)
    )
    decoded = apply_kernel(lambda ids: get_codec().decode(ids), "ids", "string")
    return docs_df.withColumn("decoded", decoded)


def round_trip(docs_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    get_codec = cache_per_worker(
        docs_df.sparkSession, Codec, _validate_tokenizer(tokenizer_json)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return to_struct_array(ids=ids, decoded=get_codec().decode(ids))

    text = F.make_valid_utf8("text")
    schema = "ids array<int>, decoded string"
    return with_kernel_columns(
        docs_df, encode_and_decode, text, schema, CODER_SLICE_BYTES
    )


class Codec:
    """BPE encoder and decoder built from a tokenizer's vocabulary and merge ranks."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        extra_code_points = count(0x100)
        char_to_byte = {
            chr(b if b in _PRINTABLE_BYTES else next(extra_code_points)): b
            for b in range(0x100)
        }
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        self._byte_ids = [vocabulary[character] for character in char_to_byte]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._merged_ids = [vocabulary[a + b] for a, b in merges]
        self._special_ids = {
            token.encode(): [id_] for token, id_ in special_tokens.items()
        }
        id_to_bytes = {id_: token.encode() for token, id_ in special_tokens.items()}
        for token in vocabulary.keys() - special_tokens.keys():
            id_to_bytes[vocabulary[token]] = bytes(map(char_to_byte.get, token))
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._split, self._code = Pretokenizer(special_tokens), WordCoder(
            self._encode_pieces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        return to_list_array(*self._code(*self._split(texts)))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs by concatenating its vocabulary entries."""
        ids, offsets = flatten_lists(id_lists)
        is_in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._strings))
        )
        data, token_offsets = flatten_bytes(
            self._strings.take(pc.if_else(is_in_range, ids, None))
        )
        contents = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        return [self._special_ids.get(piece) or self._merge(piece) for piece in pieces]

    def _merge(self, piece: bytes) -> list[int]:
        """Apply merges by lowest rank, leftmost first, in O(n log n).

        Symbols form a doubly linked list. The heap uses lazy deletion: a merge leaves the entries
        of its neighbours in place, and they are skipped if their pair no longer matches their rank.
        """
        get_rank = self._ranks.get
        # A single sentinel terminates both ends of the list, since index -1 wraps around.
        symbols = [*map(self._byte_ids.__getitem__, piece), _NO_SYMBOL]
        prev_links = list(range(-1, len(piece)))
        next_links = list(range(1, len(piece) + 1))
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged_id = symbols[left] = self._merged_ids[rank]
            symbols[right] = _NO_SYMBOL
            prev_idx = prev_links[left]
            next_idx = next_links[right]
            next_links[left], prev_links[next_idx] = next_idx, left
            if (rank := get_rank((symbols[prev_idx], merged_id))) is not None:
                heappush(heap, (rank, prev_idx))
            if (rank := get_rank((merged_id, symbols[next_idx]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _validate_tokenizer(tokenizer_json: str) -> str:
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    unsupported = [
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *map(model.get, options),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
    return tokenizer_json
