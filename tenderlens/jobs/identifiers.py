"""Jobs that audit, repair and redact tax codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.jobs.inputs import read_clean_winners, read_contracts
from tenderlens.operators import awards, identifiers
from tenderlens.plans.concurrency import run_concurrently
from tenderlens.sinks.layouts import PARQUET
from tenderlens.sources.tables import read_table, read_tables
from tenderlens.storage.workspace import resolve_output_folder


def validate_tax_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate winner and authority tax codes against the VAT and personal code checksums."""
    return identifiers.audit_codes(*read_tables(spark, data_dir, "lots", "winners"))


def classify_winner_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the tax code of each winner row as one of eight kinds."""
    winners = read_table(spark, data_dir, "winners").select(
        "src", "cig", schema.WINNER_CODE
    )
    return identifiers.with_code_kind(winners)


def classify_authority_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct tax code in the three authority columns as one of five kinds."""
    return identifiers.authority_code_dictionary(read_table(spark, data_dir, "lots"))


def normalize_company_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad winner tax codes or strip their country prefix when the result is a valid code."""
    return identifiers.company_code_repairs(read_table(spark, data_dir, "winners"))


def authority_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each contract's authority key. Placeholders are accepted; natural persons get null."""
    fields = [schema.AUTHORITY_CODE, "codice_ausa"]
    return identifiers.authority_keys(read_contracts(spark, data_dir, fields))


def redact_persons(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write lots and winners with personal codes redacted and return the unpivoted code columns."""
    root = resolve_output_folder(spark, out)

    def redact_table(table: str, *columns: str) -> DataFrame:
        redacted = identifiers.redact_persons(
            read_table(spark, data_dir, table), columns
        )
        return identifiers.unpivot_redacted(
            PARQUET.save(redacted, root / table), columns
        )

    lots, winners = run_concurrently(
        spark,
        lambda: redact_table("lots", *schema.AUTHORITY_CODE_COLUMNS),
        lambda: redact_table("winners", schema.WINNER_CODE),
    )
    return lots.union(winners)


def personal_code_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count personal tax codes per column, including those in free text, without exposing them."""

    def scan_table(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        leaks = identifiers.personal_code_leaks(df, schema.LAYOUTS[table])
        return leaks.select(F.lit(table).alias("table_name"), "*")

    return scan_table("lots").union(scan_table("winners"))


def sole_trader_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company pages that may belong to natural persons and the data they would expose."""
    contracts = read_contracts(spark, data_dir, [schema.AMOUNT])
    return awards.sole_traders(read_clean_winners(spark, data_dir), contracts)
