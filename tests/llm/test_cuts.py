"""Test span removal with Spark built-in functions against a byte-by-byte reference."""

from itertools import groupby
from random import Random

from pyspark.sql import functions as F

from tenderlens.llm.cuts import (
    extract_gap_bytes,
    complement_spans,
    spans_between_gaps,
    extract_gap_text,
)

SCHEMA = "number int, content binary, spans array<struct<start: long, end: long>>"


def run_span_removal(spark, cases) -> list[tuple]:
    cases_df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)], SCHEMA
    )
    text = F.col("content").cast("string")
    gaps = F.col("gaps")
    result_df = (
        cases_df.withColumn("gaps", complement_spans(F.col("spans")))
        .orderBy("number")
        .select(
            spans_between_gaps(gaps),
            extract_gap_bytes(text, gaps),
            extract_gap_text(text, gaps),
        )
    )
    return [
        (list(map(tuple, merged_spans)), bytes(gap_bytes), gap_text)
        for merged_spans, gap_bytes, gap_text in result_df.collect()
    ]


def reference_span_removal(content: bytes, spans) -> tuple:
    covered_offsets = {offset for start, end in spans for offset in range(start, end)}
    merged_spans, gaps = [], []
    for is_covered, group in groupby(range(len(content)), covered_offsets.__contains__):
        offsets = list(group)
        if is_covered:
            merged_spans.append((offsets[0], offsets[-1] + 1))
        else:
            gaps.append(content[offsets[0] : offsets[-1] + 1])
    return (
        merged_spans,
        b"".join(gaps),
        "".join(gap.decode(errors="ignore") for gap in gaps),
    )


def test_handles_adjacent_nested_duplicate_and_mid_character_spans(spark):
    rng, cases = Random(0), [(b"", [])]
    for _ in range(500):
        content = "".join(rng.choices("a\né€\ufffd😀", k=rng.randint(1, 12))).encode()
        bounds = range(len(content) + 1)
        spans = [tuple(sorted(rng.sample(bounds, 2))) for _ in range(rng.randint(0, 4))]
        cases.append((content, spans))
    assert run_span_removal(spark, cases) == [
        reference_span_removal(*case) for case in cases
    ]


def test_partial_utf8_sequences_do_not_merge_into_new_character(spark):
    assert run_span_removal(spark, [("éü".encode(), [(1, 3)])]) == [
        ([(1, 3)], "ü".encode(), "")
    ]


def test_handles_long_text_with_many_spans(spark):
    case = "aé€".encode() * 200_000, [
        (start, start + 9) for start in range(0, 1_190_000, 20)
    ]
    assert run_span_removal(spark, [case]) == [reference_span_removal(*case)]


def test_invalid_utf8_input_decodes_to_replacement_character(spark):
    # The invalid byte is synthetic test data.
    assert run_span_removal(spark, [(b"a\xffbcd", [(3, 4)])]) == [
        ([(3, 4)], b"a\xffbd", "a\ufffdbd")
    ]
