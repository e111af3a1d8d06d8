"""Tests of repeated span removal against a brute-force sliding window count."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlens.llm import suffix_sort
from tenderlens.llm.anchors import Fragmenter
from tenderlens.llm.repeated_spans import remove_repeats
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_ordered,
    prose,
)


def brute_force(texts: list, length: int) -> list[tuple]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [c[i : i + length] for i in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        spans = []
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + length,
                )
            )
        gaps = zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), None]
        )
        results.append((spans, b"".join(content[start:end] for start, end in gaps)))
    return results


def thue_morse(size: int, alphabet: str) -> str:
    """Return a Thue-Morse string over a two-letter alphabet.

    At the size used here, it and its complement have equal polynomial hashes modulo 2**64
    for every odd base.
    """
    return "".join(alphabet[i.bit_count() % 2] for i in range(size))


def corpus() -> list:
    rng = Random(5)
    passage = prose(rng, 60)
    base = prose(rng, 150)
    repeated = prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{repeated} | {repeated}",
        "ab" * 100,
        "cd" * 101,
        "é" * 150,
    ]
    texts += [
        f"{prose(rng, 20)} {passage[offset:]} {prose(rng, 9)}"
        for offset in range(0, 300, 7)
    ]
    texts += [replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(40)]
    for size in (199, 200):
        shared = rng.randbytes(100).hex()[:size]
        texts += [f"<{shared}>", f"[{shared}]"]
    full_text = rng.randbytes(150).hex()
    return [
        *texts,
        full_text[:150],
        full_text[150:],
        full_text,
        f"{prose(rng, 12_000)} {passage}",
    ]


@pytest.mark.parametrize("length, group_rows", [(200, 2048), (200, 4), (9, 16)])
def test_removed_spans_match_brute_force(spark, length, group_rows):
    texts = corpus()
    result_df = remove_repeats(documents(spark, texts), length, group_rows)
    assert collect_ordered(result_df, "removed", "kept_bytes") == brute_force(
        texts, length
    )


def test_handles_null_and_duplicate_ids_split_characters_and_conflicting_columns(spark):
    rows = [
        (None, "1 abcdé"),
        (None, "2-abcdè"),
        (3, "twice"),
        (3, "twice"),
        (3, None),
        (4, ""),
    ]
    actual = remove_repeats(
        support.with_conflicting_columns(support.create_documents_df(spark, rows)), 5
    ).collect()
    support.assert_input_columns_preserved(actual, "removed", "kept_text")
    assert Counter((row.doc_id, row.kept_bytes, row.kept_text) for row in actual) == {
        (None, b"1 \xa9", "1 "): 1,
        (None, b"2-\xa8", "2-"): 1,
        (3, b"", ""): 2,
        (3, b"", None): 1,
        (4, b"", ""): 1,
    }


def sorted_suffixes(content: bytes, starts: list[int]) -> list[bytes]:
    data = np.frombuffer(content, np.uint8)
    ends = np.full(len(starts), len(content))
    order, _ = suffix_sort.sort_suffixes(
        data, np.array(starts), ends, np.array([0, len(starts)])
    )
    return [content[starts[suffix] :] for suffix in order]


@settings(deadline=None, database=None, max_examples=50)
@given(st.text("ab\0", min_size=1, max_size=40))
def test_sorts_suffixes_lexicographically(text):
    content = text.encode()
    starts = list(range(len(text)))
    assert sorted_suffixes(content, starts) == sorted(
        content[start:] for start in starts
    )


def test_hash_collisions_do_not_affect_suffix_order():
    content = (thue_morse(2048, "ba") + "0" + thue_morse(2048, "ab") + "1").encode()
    assert sorted_suffixes(content, [0, 2049]) == [content[2049:], content]


def test_periodic_text_yields_few_fragments():
    data = np.zeros(70_000, np.uint8)
    assert len(Fragmenter(200, 40)(data, np.array([0, len(data)])).start) < 10
