"""Test language identification on synthetic languages and URLs."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tenderlens.llm import language_id
from tests.llm import support
from tests.llm.support import collect_ordered, prose

SYLLABLES = {
    "de": "sch ein ung ber ä ich en ge".split(),
    "en": "th ing er ly ou ed wh en".split(),
    "fr": "eau é oi ment que ai en le".split(),
}
PAGES_SCHEMA = "doc_id long, url string, declared string, text string"


def generate_text(language: str, num_words: int = 30, seed: int = 0) -> str:
    return prose(Random(seed), num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, 3_000, seed=-1)) for language in SYLLABLES
    ]
    training_df = support.table(
        spark, [*rows, (None, "x"), ("en", None)], "lang string, text string"
    )
    return language_id.fit_language_model(support.with_conflicting_columns(training_df))


def identify_languages(pages_df, model):
    evidence_df = language_id.with_text_evidence(pages_df, model)
    return language_id.fuse_evidence(evidence_df, model.languages)


def test_accuracy_on_short_held_out_texts(spark, model):
    labels = [*SYLLABLES] * 100
    rows = [
        (n, None, None, generate_text(language, 3, seed=n + 2))
        for n, language in enumerate(labels)
    ]
    predictions = collect_ordered(
        identify_languages(support.table(spark, rows, PAGES_SCHEMA), model), "language"
    )
    assert sum(map(str.__eq__, predictions, labels)) >= 0.98 * len(labels)


def test_falls_back_to_weaker_evidence_when_stronger_is_missing(spark, model):
    cases = [
        ("fr", "https://a.example.de/", "de", generate_text("fr", 20_000)),
        ("fr", None, "fr", ""),
        ("de", "https://unseen.example.at/", None, None),
        ("de", "http://ann@Blog.One.example:80/new", "xx", ""),
        ("fr", "https://unseen.two.example/", None, ""),
        ("en", "no address", None, ""),
    ]
    cases += [("de", "https://blog.one.example/", "de", generate_text("de"))] * 8
    cases += [
        ("fr", f"https://h{n}.two.example/", None, generate_text("fr"))
        for n in range(6)
    ]
    cases += [
        ("en", f"https://site{n}.example/", "en", generate_text("en"))
        for n in range(20)
    ]
    pages_df = support.table(
        spark, [(n, *case[1:]) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    predictions = collect_ordered(
        identify_languages(pages_df, model), "language", "confidence"
    )
    assert [language for language, _ in predictions] == [case[0] for case in cases]
    assert predictions[0][1] == pytest.approx(1) and 1 / 3 < predictions[5][1] < 0.7


def test_handles_nulls_ties_duplicates_conflicting_columns_and_empty_input(
    spark, model
):
    pages_df = support.with_conflicting_columns(
        support.table(spark, [(None,) * 4] * 2, PAGES_SCHEMA)
    )
    predictions = identify_languages(pages_df, model).collect()
    support.assert_input_columns_preserved(
        predictions, "text_evidence", "language", "confidence"
    )
    assert [(row.language, row.confidence) for row in predictions] == [
        ("de", pytest.approx(1 / 3))
    ] * 2
    assert identify_languages(pages_df.limit(0), model).collect() == []
    untrained_model = language_id.fit_language_model(
        support.table(spark, [], "lang string, text string")
    )
    assert [
        row.language for row in identify_languages(pages_df, untrained_model).collect()
    ] == [None, None]


def test_extracts_declared_language_from_html(spark):
    expected_by_html = {
        '<HTML class="a" LANG="de-AT">': "de",
        "<html xml:lang=fr>": "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html data-lang="de"><p lang="fr">': None,
        None: None,
    }
    pages_df = support.documents(spark, expected_by_html)
    result_df = pages_df.withColumn(
        "declared", language_id.declared_language(F.col("text"))
    )
    assert collect_ordered(result_df, "declared") == list(expected_by_html.values())
