"""Test BPE encoding and decoding against the `tokenizers` library."""

import sys
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlens.llm import bpe, words
from tenderlens.llm.pretokenizer import Pretokenizer
from tenderlens.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, read_tokenizer
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered, prose

TEXT_FRAGMENTS = [
    *" \n\t 'sdtaé1.",
    "  ",
    "ll",
    "re",
    "😀",
    "<|endoftext|>",
    "the",
    "in",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def codec(definition) -> bpe.Codec:
    return bpe.Codec(definition)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def expected_ids(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_round_trip_preserves_text(spark, definition, library):
    texts = [*EDGE_CASE_TEXTS, prose(Random(1), 30_000)]
    result_df = bpe.round_trip(documents(spark, texts), definition)
    expected = zip(expected_ids(library, texts), (text or "" for text in texts))
    assert collect_ordered(result_df, "ids", "decoded") == list(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encode_matches_reference(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_pretokenizer_matches_reference_across_unicode_planes(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    pretokens, _ = Pretokenizer([])(pa.array([text]))
    expected = [
        len(pretoken) for pretoken, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert list(map(len, pretokens.to_pylist())) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decode_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_cache_overflow_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 500)
    for seed in (1, 2, 1):
        texts = [prose(Random(seed), 200)]
        assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, definition
):
    docs_df = support.with_conflicting_columns(
        support.create_documents_df(spark, [(None, "a b")] * 2)
    )
    actual = bpe.decode(bpe.encode(docs_df, definition), definition).collect()
    support.assert_input_columns_preserved(actual, "ids", "decoded")
    assert [row.decoded for row in actual] == ["a b"] * 2
    assert bpe.round_trip(docs_df.limit(0), definition).collect() == []
    token_ids_df = support.table(
        spark, [(0, None), (1, [None, -1, 64])], "doc_id long, ids array<int>"
    )
    assert collect_ordered(bpe.decode(token_ids_df, definition), "decoded") == ["", "a"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, ["a"]), read_tokenizer(WORD_TOKENIZER))
