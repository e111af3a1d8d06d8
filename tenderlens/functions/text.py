"""String cleaning and matching expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"


def strip(value: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def clean(value: Column) -> Column:
    """Trim and uppercase the string, returning null if the result is empty."""
    return F.nullif(F.upper(strip(value)), F.lit(""))


def matches(value: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike `$`, this rejects a trailing line break."""
    return value.rlike(rf"\A(?:{pattern})\z")


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def label(value: Column) -> Column:
    """Format a string for reports, displaying null as `(null)`."""
    return F.coalesce(value, F.lit("(null)"))
