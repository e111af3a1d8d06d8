"""Test that fingerprints estimate the overlap of the full shingle sets."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tenderlens.llm import fingerprints
from tenderlens.llm.fingerprints import (
    containment,
    fingerprint,
    jaccard_similarity,
    with_fingerprint,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered, prose


def test_fingerprint_equals_shingle_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, prose(Random(1), 20_000)]
    result_df = with_fingerprint(documents(spark, texts)).withColumn(
        "all", fingerprint("text", 1)
    )
    for text, (sampled_hashes, all_hashes) in zip(
        texts, collect_ordered(result_df, "fingerprint", "all")
    ):
        words = (text or "").lower().encode().split()
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        assert len(all_hashes) == len(shingles)
        assert sampled_hashes == [
            value
            for value in all_hashes
            if value < 2**60 * fingerprints.SAMPLE_FRACTION
        ]
    assert len(sampled_hashes) == pytest.approx(
        20_000 * fingerprints.SAMPLE_FRACTION, rel=0.1
    )


def test_containment_with_skewed_lengths_and_fingerprint_merge(spark):
    words = support.words(Random(2), 20_000)
    word_lists = (
        words,
        words[:200],
        words[:1_000] + support.words(Random(3), 1_000),
        words[196:],
    )
    texts_df = support.table(
        spark, [map(" ".join, word_lists)], "a string, b string, c string, d string"
    )
    full_doc, prefix, half_overlap, suffix = map(F.col, texts_df.columns)
    result_df = texts_df.select(
        *(fingerprint(name).alias(name) for name in texts_df.columns)
    ).select(
        containment(prefix, full_doc),
        containment(half_overlap, full_doc),
        jaccard_similarity(prefix, full_doc),
        containment(prefix, suffix),
        fingerprints.merge_fingerprints(prefix, suffix) == full_doc,
    )
    assert result_df.first() == (
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.01, abs=0.01),
        0,
        True,
    )


def test_corpus_containment_handles_nulls_duplicates_and_conflicting_columns(spark):
    first, second, unseen = (prose(Random(seed), 2_000) for seed in range(3))
    rows = [(None, f"{first} {second}")] * 2 + [(1, unseen), (2, None), (3, "")]
    docs_df = support.with_conflicting_columns(support.create_documents_df(spark, rows))
    corpus = [first, second, first, None]
    actual = fingerprints.corpus_containment(
        docs_df, documents(spark, corpus)
    ).collect()
    support.assert_input_columns_preserved(actual, "contained")
    containment_by_id = {row.doc_id: row.contained for row in actual}
    assert len(actual) == 5 and containment_by_id == {
        None: pytest.approx(1, abs=0.01),
        1: 0,
        2: None,
        3: None,
    }
    assert fingerprints.corpus_containment(docs_df.limit(0), docs_df).collect() == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, capsys):
    docs_df = support.with_conflicting_columns(
        spark.range(3).selectExpr("string(id) AS text")
    )
    result_df = with_fingerprint(docs_df)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    support.assert_input_columns_preserved(result_df.collect(), "fingerprint")
