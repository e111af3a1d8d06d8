"""Checksum validation, classification, repair and redaction of Italian tax codes.

A VAT code (11 digits) identifies a company or public body. A personal code (16 alphanumeric
characters) identifies a natural person and must never be published.
"""

from functools import reduce
from operator import add
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.functions.text import holds, matches, strip

PLACEHOLDER_PREFIX = "CFAVCP-"
REDACTION_MARKER = "(hidden)"

# Checksum substitution table for A to Z in the odd positions of a personal code.
ODD_POSITION_LETTERS = "BAFHJNPRTVCESULDGIMOQKWZYX"

# Tax code category labels used in reports.
VALID_VAT = "11 digits, valid check"
INVALID_VAT = "11 digits, bad check"
SHORT = "under 11 digits"
SHORT_VALID = "under 11 digits, valid once zero-padded"
SHORT_INVALID = "under 11 digits, invalid"
PREFIXED_VAT = "IT + valid partita IVA"
VALID_PERSONAL = "16 chars, personal, valid check"
INVALID_PERSONAL = "16 chars, personal shape, bad check"
PERSONAL_PATTERN = "16 chars, personal pattern"
FOREIGN = "other (foreign or malformed)"
OTHER = "other"

_ELEVEN_DIGITS = "[0-9]{11}"
_UP_TO_TEN_DIGITS = "[0-9]{1,10}"
_16_CHAR_TOKEN_PATTERN = "(?<![A-Za-z0-9])[A-Za-z0-9]{16}(?![A-Za-z0-9])"


def _passes_luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def is_vat_code(code: Column) -> Column:
    """Check whether the code is 11 digits with a valid check digit."""
    return matches(code, _ELEVEN_DIGITS) & _passes_luhn(code)


def is_missing_leading_zeros(code: Column) -> Column:
    """Check whether zero-padding gives a valid VAT code. Padding does not affect the checksum."""
    return matches(code, _UP_TO_TEN_DIGITS) & _passes_luhn(code)


def has_country_prefix(code: Column) -> Column:
    """Check whether the code is `IT` followed by a valid VAT code."""
    return code.startswith("IT") & is_vat_code(F.substr(code, F.lit(3)))


def is_placeholder(code: Column) -> Column:
    """Check whether the code is a portal-generated placeholder for an entity with no tax code."""
    return code.startswith(PLACEHOLDER_PREFIX)


def has_personal_code_format(code: Column) -> Column:
    """Check whether the code is 16 uppercase letters or digits, without validating the checksum."""
    return matches(code, "[A-Z0-9]{16}")


def has_non_numeric_personal_code_format(code: Column) -> Column:
    """Check the same format as `has_personal_code_format`, excluding all-digit codes."""
    return matches(code, "(?![0-9]{16})[A-Z0-9]{16}")


def is_possible_personal_code(value: Column) -> Column:
    """Match any possible personal code for redaction, ignoring case and padding. Never null."""
    return holds(matches(strip(value), "[A-Za-z0-9]{16}"))


def is_personal_code(code: Column) -> Column:
    """Check whether the code has the personal code format and a valid check letter."""

    def get_checksum_letter(position: int) -> Column:
        letters = ODD_POSITION_LETTERS if position % 2 else ascii_uppercase
        character = F.substring(code, position, 1)
        return F.translate(character, digits + ascii_uppercase, letters[:10] + letters)

    total = reduce(
        add, [F.ascii(get_checksum_letter(pos)) for pos in range(1, 16)]
    ) - 15 * ord("A")
    return has_personal_code_format(code) & code.endswith(F.char(total % 26 + ord("A")))


def contains_16_char_token(text: Column) -> Column:
    """Check for a 16-character alphanumeric token, as a cheap prefilter for checksum validation."""
    return text.rlike(_16_CHAR_TOKEN_PATTERN)


def personal_codes_in(text: Column) -> Column:
    """Extract the distinct valid personal codes that appear as standalone tokens, in uppercase."""
    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_16_CHAR_TOKEN_PATTERN), 0),
        lambda t: F.upper(t),
    )
    return F.filter(F.array_distinct(tokens), is_personal_code)


def hide_personal_codes(text: Column) -> Column:
    """Redact every 16-character alphanumeric token containing a digit as `(hidden)`."""
    return F.regexp_replace(
        text, _16_CHAR_TOKEN_PATTERN + "(?<![A-Za-z]{16})", REDACTION_MARKER
    )


def shape(code: Column) -> Column:
    """Return the code's format mask, with `A` for each letter and `9` for each digit."""
    return F.translate(
        code, ascii_letters + digits, "A" * len(ascii_letters) + "9" * len(digits)
    )


def repaired(code: Column) -> Column:
    """Zero-pad a cleaned code or strip its `IT` prefix if doing so makes it valid."""
    return (
        F.when(is_missing_leading_zeros(code), F.lpad(code, 11, "0"))
        .when(has_country_prefix(code), F.substring(code, 3, 11))
        .otherwise(code)
    )


def authority_id(code: Column) -> Column:
    """Return the cleaned code if it can be published as an authority identifier, otherwise null."""
    return F.when(is_placeholder(code) | is_vat_code(code), code)


def winner_code_kind(code: Column) -> Column:
    """Classify a winner's raw tax code into one of eight categories, preserving nulls."""
    return (
        F.when(is_vat_code(code), VALID_VAT)
        .when(matches(code, _ELEVEN_DIGITS), INVALID_VAT)
        .when(is_missing_leading_zeros(code), SHORT_VALID)
        .when(matches(code, _UP_TO_TEN_DIGITS), SHORT_INVALID)
        .when(has_country_prefix(code), PREFIXED_VAT)
        .when(is_personal_code(code), VALID_PERSONAL)
        .when(has_non_numeric_personal_code_format(code), INVALID_PERSONAL)
        .when(code.isNotNull(), FOREIGN)
    )


def authority_code_kind(code: Column) -> Column:
    """Classify an authority's raw tax code into one of five categories, preserving nulls."""
    personal_code_regex = "[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]"
    return (
        F.when(is_vat_code(code), VALID_VAT)
        .when(matches(code, _ELEVEN_DIGITS), INVALID_VAT)
        .when(matches(code, _UP_TO_TEN_DIGITS), SHORT)
        .when(matches(code, personal_code_regex), PERSONAL_PATTERN)
        .when(code.isNotNull(), OTHER)
    )
