"""Jobs that each write one gold table and return it as read back from storage."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.jobs.inputs import read_contracts, read_recipients
from tenderlens.operators import awards, gold
from tenderlens.operators.changes import build_delta_changelog
from tenderlens.schema import AUTHORITY_CODE, TOWN
from tenderlens.session import wide_rows
from tenderlens.sinks.gold_tables import GOLD_TABLES
from tenderlens.sources.tables import read_table, read_tables
from tenderlens.storage.workspace import resolve_output_folder


def municipality_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write lot counts and value by municipality, year and procedure for municipality pages."""
    contracts = read_contracts(spark, data_dir, [*gold.SUMMARY_FIELDS, TOWN])
    return _save_gold_table(
        gold.municipality_totals(contracts), "municipality_totals", out
    )


def authority_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write lot counts and value by authority, year and procedure for authority pages."""
    contracts = read_contracts(spark, data_dir, [*gold.SUMMARY_FIELDS, AUTHORITY_CODE])
    return _save_gold_table(gold.authority_totals(contracts), "authority_totals", out)


def company_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write awarded lot counts and value by company, year and procedure for company pages."""
    contracts = read_contracts(spark, data_dir, gold.SUMMARY_FIELDS)
    company_awards = awards.company_awards(read_recipients(spark, data_dir), contracts)
    return _save_gold_table(gold.company_totals(company_awards), "company_totals", out)


def regional_contracts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write contracts partitioned by region, sorted for page queries, personal codes redacted."""
    contracts = read_contracts(spark, data_dir, gold.REGIONAL_FIELDS)
    regional = gold.regional_contracts(
        contracts, read_table(spark, data_dir, "region_codes")
    )
    return _save_gold_table(regional, "regional_contracts", out)


def search_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a JSON index of authority and company names, partitioned by first letter."""
    entities = awards.entities(*read_tables(spark, data_dir, "lots", "winners"))
    return _save_gold_table(gold.search_index(entities), "search_index", out)


def quality_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a report of format errors, main-row errors, winner coverage and implausible amounts."""
    lots, winners = read_tables(spark, data_dir, "lots", "winners")
    report = gold.quality_report(
        lots, winners, read_contracts(spark, data_dir, gold.FLAG_FIELDS)
    )
    return _save_gold_table(report, "quality_report", out)


@wide_rows
def release_changelog(
    spark: SparkSession, data_dir: str, out: str | None = None, *, first_delta: str
) -> DataFrame:
    """Write the contracts added or changed from `first_delta` onward, with the changed columns."""
    changes = build_delta_changelog(read_table(spark, data_dir, "lots"), first_delta)
    return _save_gold_table(changes, "release_changelog", out)


def _save_gold_table(rows: DataFrame, table: str, out: str | None) -> DataFrame:
    return GOLD_TABLES[table].layout.save(
        rows, resolve_output_folder(rows.sparkSession, out)
    )
