"""Detect secrets and the related parts of multi-part credentials.

A username, short password or address means little alone, but together they grant access. These
*weak* candidates are reported only when an interval join finds complementary parts in the same
scope: one paragraph, within `reach` characters. Scopes never cross documents, so no shuffle is
needed. All rows are returned, including duplicates, and runtime is linear in the text length.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.arrays import merge_intervals
from tenderlens.llm.udfs import apply_kernel

MAX_PAIRING_DISTANCE = 300
REDACTION_MARKER = "[REDACTED]"

# A SECRET is recognized by its context and pairs with an identifier or an endpoint. RANDOM text
# only looks like a secret, as checksums in URLs do, so it requires an identifier.
SECRET = "secret"
RANDOM = "random"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A detection rule. Group 1 is the span; the last group needs `shortest` or more characters."""

    kind: str
    role: str
    pattern: str
    shortest: int = 1


class Span(NamedTuple):
    """A candidate match, with offsets in code points."""

    start: int
    end: int
    rule: Rule


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# Excludes placeholders such as <name>, ${NAME}, [REDACTED] or ****.
_VALUE_PATTERN = r"""([^\s"',;<>$*{\[][^\s"',;]*)"""

BASE_RULES = (
    Rule(
        "assign",
        SECRET,
        rf"((?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([\w+/.=-]+))",
        12,
    ),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})"),
    Rule("hex", RANDOM, r"([0-9a-f]{16,})"),
)
WEAK_RULES = (
    Rule("identifier", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16}|AC[0-9a-f]{32})\b"),
    Rule("identifier", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@"),
    Rule(
        "identifier",
        IDENTIFIER,
        rf"(?i:user(?:name)?|login|\buid|(?:user|client|account|app|key)[_ -]?s?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    Rule("secret", SECRET, r"://[^\s:/@]+:([^\s/@<$*{\[][^\s/@]*)@"),
    Rule(
        "secret",
        SECRET,
        r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret)[_ -]?key)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        shortest=4,
    ),
    Rule("secret", RANDOM, r"([A-Za-z0-9+/]{40,}={0,2})"),
    Rule("endpoint", ENDPOINT, r"[a-z]://(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)"),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    Rule("endpoint", ENDPOINT, r"\b(\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})\b"),
)
BASE_KINDS = [rule.kind for rule in BASE_RULES]

_KINDS = [rule.kind for rule in BASE_RULES + WEAK_RULES]
# Every text with a finding matches one of these patterns. Arrow checks them far faster than Python.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in BASE_RULES + WEAK_RULES if rule.role != ENDPOINT
)
_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_FINDING_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "credential": pa.int32(),
}


def find_secrets(docs: DataFrame, reach: int = MAX_PAIRING_DISTANCE) -> DataFrame:
    """Add or replace a `secrets` column with the findings in `text`, sorted by start and kind.

    Each finding has a `kind`, a `start` and an exclusive `end` in code points. The base kinds
    `assign`, `access` and `hex` are always reported; `identifier`, `secret` and `endpoint` only
    when linked. Linked findings share a `credential` id, which is null for unlinked findings.
    Null text yields an empty array.
    """
    result_type = "array<struct<kind: string, start: long, end: long, credential: int>>"
    text = F.make_valid_utf8("text")
    return docs.withColumn(
        "secrets", apply_kernel(partial(_list_findings, reach), text, result_type)
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_PAIRING_DISTANCE, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each merged span of findings in `text` with `marker`. Other texts are unchanged."""
    redacted = apply_kernel(
        partial(_redact, reach, marker), F.make_valid_utf8("text"), "string"
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def scan_text(
    text: str, reach: int = MAX_PAIRING_DISTANCE
) -> list[tuple[str, int, int, int | None]]:
    """Return the findings in one text. A part near several secrets is linked to the first."""
    spans_by_rule = {rule: list(_find_rule_matches(rule, text)) for rule in BASE_RULES}
    for rule in WEAK_RULES:
        spans_by_rule[rule] = [
            span
            for span in _find_rule_matches(rule, text)
            if not _is_covered(span, spans_by_rule)
        ]
    credential_ids = {span: None for rule in BASE_RULES for span in spans_by_rule[rule]}
    candidate_parts = [
        spans
        for rule, spans in spans_by_rule.items()
        if rule.role in (IDENTIFIER, ENDPOINT)
    ]
    secrets = (
        s
        for rule, spans in spans_by_rule.items()
        if rule.role in (SECRET, RANDOM)
        for s in spans
    )
    paragraph_offsets = [
        0,
        *(match.end() for match in _PARAGRAPH_BREAK.finditer(text)),
        len(text),
    ]

    next_id = 0
    for secret in sorted(secrets):
        paragraph = bisect_right(paragraph_offsets, secret.start)
        start = max(secret.start - reach, paragraph_offsets[paragraph - 1])
        end = min(secret.end + reach, paragraph_offsets[paragraph])
        nearby = [
            span
            for spans in candidate_parts
            for span in _find_overlapping_spans(spans, start, end)
        ]
        parts = [
            span
            for span in nearby
            if span.end <= secret.start or span.start >= secret.end
        ]
        if any(
            secret.rule.role == SECRET or part.rule.role == IDENTIFIER for part in parts
        ):
            credential_ids |= {
                s: next_id for s in (secret, *parts) if credential_ids.get(s) is None
            }
            next_id += 1
    sorted_spans = sorted(
        credential_ids, key=lambda s: (s.start, _KINDS.index(s.rule.kind), s.end)
    )
    return [
        (span.rule.kind, span.start, span.end, credential_ids[span])
        for span in sorted_spans
    ]


def _find_rule_matches(rule: Rule, text: str) -> Iterator[Span]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(match.groups()[-1]) >= rule.shortest:
            yield Span(*match.span(1), rule)


def _find_overlapping_spans(spans: list[Span], start: int, end: int) -> list[Span]:
    """Find spans overlapping [start, end). A rule's spans are disjoint, so both ends are sorted."""
    first = bisect_right(spans, start, key=attrgetter("end"))
    return spans[first : bisect_left(spans, end, key=attrgetter("start"))]


def _is_covered(span: Span, spans_by_rule: dict[Rule, list[Span]]) -> bool:
    """Return whether a base span, or an earlier span of the same kind, contains `span`."""
    return any(
        other.start <= span.start and span.end <= other.end
        for rule, spans in spans_by_rule.items()
        if rule.kind in (*BASE_KINDS, span.rule.kind)
        for other in _find_overlapping_spans(spans, span.start, span.end)
    )


def _scan_texts(texts: pa.Array, reach: int) -> Iterator[tuple[int, str, list]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        if findings := scan_text(text, reach):
            yield row, text, findings


def _list_findings(reach: int, texts: pa.Array) -> pa.Array:
    findings_by_row = {row: findings for row, _, findings in _scan_texts(texts, reach)}
    results = [findings_by_row.get(row, []) for row in range(len(texts))]
    return pa.array(results, pa.list_(pa.struct(_FINDING_FIELDS)))


def _redact(reach: int, marker: str, texts: pa.Array) -> pa.Array:
    redacted = [None] * len(texts)
    for row, text, findings in _scan_texts(texts, reach):
        starts, ends = merge_intervals(
            *np.array([finding[1:3] for finding in findings]).T
        )
        redacted[row] = marker.join(
            text[a:b] for a, b in zip([0, *ends], [*starts, None])
        )
    return pa.array(redacted, pa.string())
