"""Cutting byte ranges out of texts with built-in functions, so that no text visits Python."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.llm.rows import evaluate_once

# Beyond the end of any text.
_MAX_OFFSET = (1 << 31) - 1

# With one character for each UTF-8 byte: a character's tail at the start, or its head at the end.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def span(start: Column, end: Column) -> Column:
    """The bytes from `start`, counted from 0, up to but not including `end`."""
    return F.struct(start.alias("start"), end.alias("end"))


def complement_spans(spans: Column) -> Column:
    """The spans that these leave free, in order. Only the first and the last may hold no byte.

    With starts and ends sorted apart, a gap opens wherever the n-th end precedes the next start.
    """
    ends = F.array_prepend(F.sort_array(spans["end"]), -1)
    starts = F.array_append(F.sort_array(spans["start"]), _MAX_OFFSET)

    def gap(end: Column, start: Column) -> Column:
        return F.when(end < start, span(F.greatest(end, F.lit(0)), start))

    return F.array_compact(F.zip_with(ends, starts, gap))


def spans_between_gaps(gaps: Column) -> Column:
    """The maximal runs that the spans behind these gaps cover."""
    later = F.slice(gaps, 2, F.size(gaps))
    return F.transform(
        later, lambda gap, before: span(gaps[before]["end"], gap["start"])
    )


def extract_gap_bytes(text: Column, gaps: Column) -> Column:
    """The text's UTF-8 bytes within the gaps, concatenated."""
    return F.array_join(_slice_gaps(text, gaps).cast("array<string>"), "").cast(
        "binary"
    )


def extract_gap_text(text: Column, gaps: Column) -> Column:
    """The characters that lie wholly within a gap."""

    def whole_characters(piece: Column) -> Column:
        trimmed = F.regexp_replace(
            F.decode(piece, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )
        mended = F.encode(trimmed, "ISO-8859-1").cast("string")
        return F.coalesce(
            F.try_validate_utf8(piece.cast("string")), F.make_valid_utf8(mended)
        )

    return F.array_join(F.transform(_slice_gaps(text, gaps), whole_characters), "")


def _slice_gaps(text: Column, gaps: Column) -> Column:
    def cut(content: Column) -> Column:
        return F.transform(
            gaps, lambda g: F.substr(content, g["start"] + 1, g["end"] - g["start"])
        )

    return evaluate_once(text.cast("binary"), cut)
