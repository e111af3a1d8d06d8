"""Strict parsers for portal values. Unsupported formats return null instead of raising an error.

Spark's casts alone are too permissive: they accept `2025` as a date and `1e3` as an amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.functions.text import clean, matches, strip

NUMBER_PATTERN = r"-?[0-9]{1,15}(?:\.[0-9]+)?"
CPV_WITH_CHECK_DIGIT = "[0-9]{8}-[0-9]"
CPV_UNAVAILABLE = "99999999"


def is_cig(value: Column) -> Column:
    """Check whether the value is a well-formed CIG (lot identifier)."""
    return matches(value, "[A-Z0-9]{10}")


def is_cup(value: Column) -> Column:
    """Check whether the value is a well-formed CUP (public investment project code)."""
    return matches(value, "[A-Z0-9]{15}")


def is_municipality_code(value: Column) -> Column:
    """Check whether the value is a well-formed municipality code."""
    return matches(value, "[0-9]{6}")


def to_amount(value: Column) -> Column:
    """Parse a euro amount to two decimal places, rounding half away from zero."""
    trimmed = strip(value)
    return F.when(matches(trimmed, NUMBER_PATTERN), trimmed.try_cast("decimal(18,2)"))


def parse_iso_date(value: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        matches(value, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), value.try_cast("date")
    )


def to_date(value: Column) -> Column:
    """Trim surrounding whitespace and parse the value with `parse_iso_date`."""
    return parse_iso_date(strip(value))


def to_integer(value: Column) -> Column:
    """Parse an integer formatted like `2`, `02` or `2.0`."""
    trimmed = strip(value)
    digits = F.substring_index(trimmed, ".", 1)
    return F.when(matches(trimmed, r"[0-9]{1,9}(?:\.0)?"), digits.try_cast("int"))


def to_code(value: Column) -> Column:
    """Clean a code and remove the `.0` suffix that some files add, preserving leading zeros."""
    return F.regexp_replace(clean(value), r"\A([0-9]+)\.0\z", "$1")


def to_cpv8(value: Column) -> Column:
    """Extract the eight-digit CPV product code, or null if malformed or marked as unavailable."""
    digits = F.substring(strip(value), 1, 8)
    return F.when(matches(digits, f"(?!{CPV_UNAVAILABLE})[0-9]{{8}}"), digits)


def cpv_division(cpv8: Column) -> Column:
    """Extract the CPV division, the top level of the product classification."""
    return F.substring(cpv8, 1, 2)


def shortest_number(number: Column) -> Column:
    """Normalize a numeric string of any precision: `02.50` becomes `2.5`, `-0.0` becomes `0`."""
    unpadded = F.regexp_replace(
        number, r"\A(-?)0*([0-9]+)(?:(\.[0-9]*[1-9])|\.)?0*\z", "$1$2$3"
    )
    return F.regexp_replace(unpadded, r"\A-0\z", "0")
