"""Tests of clause-level toxicity scoring and lexicon learning. All abusive text is synthetic."""

from random import Random

import pyarrow as pa
import pytest

from tenderlens.llm.toxicity import ClauseScorer, learn_lexicon, score_toxicity
from tenderlens.llm.toxicity_grammar import ENGLISH
from tenderlens.llm.transducers import Arc, Transducer
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered, prose

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(*texts: str) -> list[float]:
    return ClauseScorer(ENGLISH)(pa.array(texts)).field("toxicity").to_pylist()


@pytest.mark.parametrize(
    "abusive, harmless",
    [
        ("You are an idiot.", "You are not an idiot."),
        ("He is a moron!", "The paper reported that he is a moron."),
        ("you loser", 'you read the word "loser"'),
        ("You are trash.", "Take out the trash. Thank you."),
        ("I will kill you.", "I will never kill you."),
        ("We are going to hurt them", "This will kill the process"),
        ("It is not fair, but you’re an IDIOT", "It is fair\nyou aren’t an idiot"),
    ],
)
def test_score_depends_on_clause_context(abusive, harmless):
    abusive_score, harmless_score = scores(abusive, harmless)
    assert harmless_score < 0.5 <= abusive_score


def test_detects_toxicity_at_end_of_long_text():
    text = prose(Random(1), 20_000)
    clean_score, toxic_score = scores(text, text + ". You idiot." * 3)
    assert clean_score < 0.5 <= toxic_score


def test_composition_multiplies_arc_weights_and_sums_over_paths():
    either_case = Transducer(0, lambda _, x: [Arc(0, x, 2.0), Arc(0, x.upper(), 3.0)])
    one_uppercase = Transducer(
        0, lambda n, x: [Arc(n + x.isupper(), x)], lambda n: float(n == 1)
    )
    assert either_case.compose(one_uppercase).weigh("abc") == 3 * (3 * 2 * 2)


def test_lexicon_learned_for_unknown_language_generalizes_to_held_out_texts(spark):
    rng = Random(9)
    true_labels = [int(n % 6 == 0) for n in range(600)]
    texts = []
    for is_toxic in true_labels:
        tokens = support.words(rng, 80)
        tokens += [
            rng.choice(["grax", "wryth"]) + prose(rng, 1) for _ in range(3 * is_toxic)
        ]
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    train_labels = [
        *enumerate(true_labels[:400]),
        (0, 1),
        (1, None),
        (None, 1),
        (600, 1),
        (7_000, 1),
    ]
    docs = support.with_conflicting_columns(documents(spark, [*texts, None]))
    lexicon = learn_lexicon(
        docs, support.table(spark, train_labels, LABELS_SCHEMA), sample_docs=300
    )
    predicted = [
        score >= 0.5
        for score in collect_ordered(score_toxicity(docs, lexicon), "toxicity")
    ]
    assert sum(map(int.__eq__, true_labels[400:], predicted[400:])) >= 198


def test_lexicon_falls_back_to_english_without_both_classes(spark):
    docs = documents(spark, ["a", "b"])
    for labels in ([], [(0, 1), (1, 1)]):
        assert (
            learn_lexicon(docs, support.table(spark, labels, LABELS_SCHEMA)) == ENGLISH
        )


def test_handles_edge_case_texts_duplicates_conflicting_columns_and_empty_input(spark):
    docs = support.with_conflicting_columns(
        support.create_documents_df(
            spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
        )
    )
    actual = score_toxicity(docs).collect()
    support.assert_input_columns_preserved(actual, "toxicity", "matched_clauses")
    assert [row.toxicity for row in actual] == scores("") * len(EDGE_CASE_TEXTS) * 2
    assert score_toxicity(docs.limit(0)).collect() == []
