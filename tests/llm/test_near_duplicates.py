"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderlens.llm.minhash import MinHash
from tenderlens.llm.near_duplicates import find_near_duplicates
from tenderlens.llm.shingles import hashed_shingles, numbered_shingles
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_ordered,
    prose,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(texts: list, threshold_percent: int) -> list[tuple]:
    shingle_sets, labels = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b in combinations(labels, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def corpus() -> list:
    rng = Random(3)
    base = prose(rng, 150)
    boilerplate = prose(rng, 80)
    boundary_words = support.words(rng, 104)
    chain = [prose(rng, 120)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *chain, *[base] * 5, base.upper()]
    texts += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(60)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(3, 30))}" for _ in range(40)]
    texts += [replace_random_words(rng, text, 1) for text in texts[-50::5]]
    texts += [
        " ".join(words)
        for words in (boundary_words, boundary_words[:89], boundary_words[16:])
    ]
    texts += [
        long_text := prose(rng, 30_000),
        replace_random_words(rng, long_text, 100),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("percent, tile_docs", [(85, 512), (80, 6)])
def test_components_match_brute_force(spark, percent, tile_docs):
    texts = corpus()
    result_df = find_near_duplicates(
        documents(spark, texts), percent / 100, tile_docs=tile_docs
    )
    assert collect_ordered(result_df, *RESULT_COLUMNS) == brute_force(texts, percent)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (None, None),
        (4, "a b"),
        (4, "a b"),
        (7, "A  b"),
        (7, "c"),
        (9, "c"),
    ]
    actual = find_near_duplicates(
        support.with_conflicting_columns(support.create_documents_df(spark, rows))
    ).collect()
    support.assert_input_columns_preserved(actual, *RESULT_COLUMNS)
    result_counts = Counter((row.doc_id, row.component_id, row.kept) for row in actual)
    assert result_counts == {
        (None, None, True): 2,
        (4, 4, True): 2,
        (7, 4, False): 2,
        (9, 4, False): 1,
    }


@pytest.mark.parametrize("shingles", [hashed_shingles, numbered_shingles])
def test_shingle_overlap_matches_reference(shingles):
    texts = corpus()[:60]
    shingle_sets = [set(values.tolist()) for values in shingles(pa.array(texts), 5)]
    for (actual_a, expected_a), (actual_b, expected_b) in combinations(
        zip(shingle_sets, map(shingle_set, texts)), 2
    ):
        assert (len(actual_a), len(actual_a & actual_b)) == (
            len(expected_a),
            len(expected_a & expected_b),
        )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 100, 160, 200])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    minhash = MinHash(0.8, bits)
    num_exclusive = (200 - shared) // 2
    unions = np.random.default_rng(1).integers(
        1 << 64, size=(150, 200), dtype=np.uint64
    )
    (bands, signatures), (other_bands, other_signatures) = (
        minhash.sketch(list(sets))
        for sets in (unions[:, num_exclusive:], unions[:, : 200 - num_exclusive])
    )
    estimates = minhash.estimate(signatures, other_signatures)
    assert signatures[0].nbytes == 32 * bits
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.015)
    is_candidate = (bands == other_bands).any(axis=1) & (
        estimates >= minhash.least_estimate
    )
    assert is_candidate.all() if shared >= 160 else is_candidate.mean() < 0.1
