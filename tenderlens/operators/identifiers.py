"""Table-level auditing, repair and redaction of tax codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions import tax_codes
from tenderlens.functions.lots import get_authority_id
from tenderlens.functions.text import clean, holds, strip
from tenderlens.operators.reshape import cells, fill_missing_column_stats
from tenderlens.schema import AUTHORITY_CODE, AUTHORITY_CODE_COLUMNS, WINNER_CODE


def audit_codes(lots: DataFrame, winners: DataFrame) -> DataFrame:
    """Count occurrences of each raw tax code and validate its VAT and personal code checksums."""
    code = F.col("code")
    codes = _authority_codes(lots).union(winners.select(WINNER_CODE).dropna())
    return (
        codes.groupBy("code")
        .agg(F.count("*").alias("uses"))
        .withColumn("vat_valid", tax_codes.is_vat_code(code))
        .withColumn("personal_valid", tax_codes.is_personal_code(code))
    )


def with_code_kind(winners: DataFrame) -> DataFrame:
    """Add the tax code `kind` to each winner row. Does not require a shuffle."""
    return winners.withColumn("kind", tax_codes.winner_code_kind(F.col(WINNER_CODE)))


def authority_code_dictionary(lots: DataFrame) -> DataFrame:
    """Return the distinct codes in the three authority columns, each with its `kind`."""
    codes = _authority_codes(lots).distinct()
    return codes.withColumn("kind", tax_codes.authority_code_kind(F.col("code")))


def company_code_repairs(winners: DataFrame) -> DataFrame:
    """Map each raw winner code to its repaired value and the type of repair applied."""
    cleaned_code = F.col("cleaned")
    repair_type = (
        F.when(tax_codes.is_missing_leading_zeros(cleaned_code), "padded")
        .when(tax_codes.has_country_prefix(cleaned_code), "prefix_stripped")
        .otherwise("none")
    )
    return (
        winners.dropna(subset=WINNER_CODE)
        .groupBy(F.col(WINNER_CODE).alias("raw_code"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("cleaned", clean(F.col("raw_code")))
        .withColumns({"code": tax_codes.repaired(cleaned_code), "repair": repair_type})
        .withColumn("validated", holds(tax_codes.is_vat_code(F.col("code"))))
        .select("raw_code", "code", "repair", "validated", "n_rows")
    )


def authority_keys(contracts: DataFrame) -> DataFrame:
    """Return each contract's authority ID and registry number.

    `key_kind` classifies the authority's tax code, explaining why the ID is present or null.
    """
    code = F.col(AUTHORITY_CODE)
    key_kind = (
        F.when(code.isNull(), "missing")
        .when(tax_codes.is_vat_code(code), "vat")
        .when(tax_codes.is_placeholder(code), "placeholder")
        .when(tax_codes.has_personal_code_format(code), "person")
        .otherwise("invalid")
    )
    return contracts.select(
        "cig", get_authority_id(), key_kind.alias("key_kind"), "codice_ausa"
    )


def redact_persons(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null out possible personal tax codes in `columns` and add `<column>_is_person` flags.

    Codes are not replaced with hashes because they can be guessed from a name and date of birth.
    """
    flagged = df.withColumns(
        {
            f"{name}_is_person": tax_codes.is_possible_personal_code(F.col(name))
            for name in columns
        }
    )
    return flagged.withColumns(
        {name: F.when(~F.col(f"{name}_is_person"), F.col(name)) for name in columns}
    )


def unpivot_redacted(redacted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the output of `redact_persons` to one row per input row and code column."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            "src",
            "cig",
            F.col(name).alias("code"),
            F.col(f"{name}_is_person").alias("is_person"),
        )
        for name in columns
    ]
    return redacted.select(F.inline(F.array(*column_structs)))


def personal_code_leaks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values per column that contain a valid personal tax code, alone or embedded in text."""
    value = F.col("value")
    matches = (
        cells(df, columns)
        .filter((F.octet_length(value) >= 16) & tax_codes.contains_16_char_token(value))
        .select(
            "column_name",
            (F.length(strip(value)) > 16).alias("is_embedded"),
            F.posexplode(tax_codes.personal_codes_in(value)).alias("position", "code"),
        )
    )
    is_first_match = F.col("position") == 0
    counts = matches.groupBy("column_name").agg(
        F.count_if(is_first_match).alias("cells_with_code"),
        F.count_if(is_first_match & F.col("is_embedded")).alias("embedded_cells"),
        F.count_distinct("code").alias("distinct_codes"),
    )
    return fill_missing_column_stats(counts, columns)


def _authority_codes(lots: DataFrame) -> DataFrame:
    return (
        cells(lots, AUTHORITY_CODE_COLUMNS)
        .select(F.col("value").alias("code"))
        .dropna()
    )
