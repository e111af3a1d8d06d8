"""Tests of secret detection, credential grouping and redaction. All credentials are synthetic."""

import re
from random import Random

import pytest

from tenderlens.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered

ACCESS_ID = "AKIA" + "MADEUP00" * 2
KEY = "Made/Up+Key" * 4
ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)
TEXT_FRAGMENTS = [
    "password",
    "ToKen",
    "api_key",
    "apikey",
    "ſecret",
    "AKIA",
    "0123abcd",
    "ABCDEF7",
    "user",
]
TEXT_FRAGMENTS += [*"=:=\"'  é😀\n-", "://", "@", "x" * 11]


def reference_spans(text: str) -> list[tuple]:
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(ASSIGNMENT, text, re.I | re.A) if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *m.span()) for kind, matches in matches_by_kind.items() for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_matches(text: str) -> list[tuple]:
    return [
        (kind, text[start:end], credential)
        for kind, start, end, credential in scan_text(text)
    ]


def test_base_findings_match_reference_regexes(spark):
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(2_000)),
    ]
    texts.append("é " * 500_000 + f"{ACCESS_ID} {ACCESS_ID[:17]} {'a' * 15} {'b' * 16}")
    actual = collect_ordered(find_secrets(documents(spark, texts)), "secrets")
    base_spans = [
        [span[:3] for span in spans if span.kind in BASE_KINDS] for spans in actual
    ]
    assert base_spans == [reference_spans(text or "") for text in texts]
    assert actual == [scan_text(text or "") for text in texts]


@pytest.mark.parametrize(
    "text",
    [
        "password = tulip7",
        "user: ann, host = db.example.org",
        f"checksum {KEY} of https://files.example.org/a",
        "user: ann\n\npassword = tulip7",
        "user: ann" + " and so on" * 40 + " password = tulip7",
        "user: ann password = ${PASSWORD}",
    ],
)
def test_unpaired_weak_candidates_are_not_reported(text):
    assert scan_text(text) == []


def test_related_findings_share_credential_index():
    text = (
        f"user: ann pwd=tulip7 host=db.example.org\n\n{ACCESS_ID} {KEY}\n\n{'0f' * 8}"
    )
    assert scan_matches(text) == [
        ("identifier", "ann", 0),
        ("secret", "tulip7", 0),
        ("endpoint", "db.example.org", 0),
        ("access", ACCESS_ID, 1),
        ("secret", KEY, 1),
        ("hex", "0f" * 8, None),
    ]


def test_detects_credential_in_connection_url():
    assert scan_matches("see postgres://ann:tulip7@db.example.org:5432/shop") == [
        ("identifier", "ann", 0),
        ("secret", "tulip7", 0),
        ("endpoint", "db.example.org:5432", 0),
    ]


def test_redaction_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, f"😀 token = {'0f' * 9}, {ACCESS_ID}.")] * 2 + [
        (1, None),
        (2, ""),
        (3, "clean"),
    ]
    docs = support.with_conflicting_columns(support.create_documents_df(spark, rows))
    actual = find_secrets(redact_secrets(docs)).collect()
    support.assert_input_columns_preserved(actual, "secrets")
    assert [row.text for row in actual] == ["😀 [REDACTED], [REDACTED]."] * 2 + [
        None,
        "",
        "clean",
    ]
    assert not any(row.secrets for row in actual)
    assert find_secrets(docs.limit(0)).collect() == []
