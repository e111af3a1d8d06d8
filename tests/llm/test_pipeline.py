"""End-to-end tests of the corpus pipeline stages. The toxic text and credential are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tenderlens.storage.workspace import materialize
from tests.llm import support
from tests.llm.support import replace_random_words, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, ORIGINAL, PASSAGE = (prose(Random(seed), 200) for seed in range(3))
LONG_TEXT = prose(Random(4), 5_000)
ROWS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, "You are a worthless idiot."),
    (3, ORIGINAL),
    (4, ORIGINAL),
    (5, replace_random_words(Random(5), ORIGINAL, 2)),
    (6, f"<{PASSAGE}>{LONG_TEXT}"),
    (7, f"[{PASSAGE}]"),
    (8, "the token = madeUpForTheTest1 opens it"),
    (9, None),
    (10, ""),
    (None, "no id"),
]


def corpus(spark, rows):
    full_rows = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in rows
    ]
    return support.table(spark, full_rows, DOCUMENTS_SCHEMA)


def write_folder(spark, data_dir, rows) -> str:
    corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    support.table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Run the stages in order and return their output rows, keyed by stage name."""
    data_dir = write_folder(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    docs = support.with_conflicting_columns(corpus(spark, ROWS))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def texts_by_id(rows: list) -> dict:
    return {row.doc_id: row.text for row in rows}


def test_toxicity_stage_drops_only_toxic_document(after):
    assert Counter(row[:2] for row in after["toxicity"]) == Counter(
        r for r in ROWS if r[0] != 2
    )


def test_deduplication_keeps_one_document_per_cluster(after):
    row_counts = Counter(row[:2] for row in after["near_duplicates"])
    assert row_counts == {row: 1 for row in ROWS if row[0] not in (2, 4, 5)}


def test_repeated_passages_stage_removes_only_shared_passage(after):
    expected = texts_by_id(after["near_duplicates"]) | {6: f"<>{LONG_TEXT}", 7: "[]"}
    assert texts_by_id(after["repeated_passages"]) == expected


def test_secrets_stage_redacts_only_the_secret(after):
    expected = texts_by_id(after["repeated_passages"]) | {8: "the [REDACTED] opens it"}
    assert texts_by_id(after["secrets"]) == expected


def test_packing_includes_all_remaining_documents(after):
    chunk_counts = Counter(row.doc_id for row in after["packing"])
    assert (
        chunk_counts.keys() == texts_by_id(after["secrets"]).keys()
        and chunk_counts[6] > 1
    )
    assert [row.length for row in after["packing"] if row.doc_id in (9, 10)] == [1, 1]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(spark, after, name):
    support.assert_input_columns_preserved(after[name])
    assert (
        list(after[name][0].asDict())
        == corpus(spark, []).columns + support.CONFLICTING_COLUMNS
    )
    assert all(row.n_chars == len(row.text or "") for row in after[name])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
