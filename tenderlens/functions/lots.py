"""Row-level predicates for lots and contracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.functions.tax_codes import authority_id
from tenderlens.functions.text import holds
from tenderlens.schema import (
    AMOUNT,
    AUTHORITY_CODE,
    DIRECT_AWARD,
    FRAMEWORK,
    MAIN_FLAG,
    PROCEDURE,
    TENDER_AMOUNT,
)

# Legal limits for direct awards: one for services or supplies, and one for works.
DIRECT_AWARD_LIMIT_EUROS = 140_000
DIRECT_WORKS_LIMIT_EUROS = 150_000

# The utilities sectors follow their own rules up to these European thresholds (2024 and 2025).
UTILITIES_LIMIT_EUROS = 443_000
UTILITIES_WORKS_LIMIT_EUROS = 5_538_000

LARGE_DIRECT_AWARD_EUROS = 100_000_000


def is_main_row() -> Column:
    """Check whether the row has the lot's main category. Count or sum only these rows."""
    return F.col(MAIN_FLAG) == "1"


def is_direct_award() -> Column:
    """Check whether the lot was awarded without competition. Never null."""
    return F.col(PROCEDURE).eqNullSafe(DIRECT_AWARD)


def is_call_off() -> Column:
    """Check whether the lot is a call-off under another lot's framework agreement. Never null."""
    return holds(F.col(FRAMEWORK) != F.col("cig"))


def is_large_direct_award() -> Column:
    """Check whether the lot is a direct award above the plausibility threshold. Never null."""
    return holds(is_direct_award() & (F.col(AMOUNT) > LARGE_DIRECT_AWARD_EUROS))


def exceeds_tender_amount() -> Column:
    """Check whether the lot amount exceeds its tender's total amount. Never null."""
    return holds(F.col(AMOUNT) > F.col(TENDER_AMOUNT))


def is_flagged() -> Column:
    """Check whether the lot violates either amount plausibility rule."""
    return is_large_direct_award() | exceeds_tender_amount()


def get_authority_id() -> Column:
    """Return the `authority_id` of a cleaned row, or null for personal and invalid codes."""
    return authority_id(F.col(AUTHORITY_CODE)).alias("authority_id")
