"""Jobs that provide data for the explorer and the town, authority and company pages."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens import schema
from tenderlens.jobs.gold import regional_contracts
from tenderlens.jobs.inputs import read_clean_winners, read_contracts, read_recipients
from tenderlens.operators import awards, explorer, pages
from tenderlens.sinks.gold_tables import read_region
from tenderlens.sinks.layouts import BY_SOURCE_FILE
from tenderlens.sources.tables import read_table
from tenderlens.storage.workspace import resolve_output_folder


def explorer_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the lot files unchanged as all-string Parquet and return counts of the written data."""
    lots = read_table(spark, data_dir, "lots", spread=True)
    return explorer.content_counts(
        BY_SOURCE_FILE.save(lots, resolve_output_folder(spark, out))
    )


def parquet_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lot rows without reading any columns."""
    return explorer.row_count(read_table(spark, data_dir, "lots"))


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent procedure types."""
    return explorer.top_procedures(read_table(spark, data_dir, "lots"))


def top_authorities_in_region(
    spark: SparkSession, data_dir: str, section: str = "SEZIONE REGIONALE VENETO"
) -> DataFrame:
    """Return the top ten authorities in a regional section by tendered value."""
    return explorer.top_authorities(read_table(spark, data_dir, "lots"), section)


def town_top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's top ten companies by awarded value, for the town page."""
    winners = read_clean_winners(spark, data_dir)
    contracts = read_contracts(spark, data_dir, [schema.TOWN, schema.AMOUNT])
    company_awards = awards.company_awards(awards.recipients(winners), contracts)
    return pages.town_top_recipients(company_awards, awards.companies(winners))


def authority_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product categories by tendered value for each authority's page."""
    fields = [schema.AUTHORITY_CODE, schema.CATEGORY, "descrizione_cpv", schema.AMOUNT]
    return pages.authority_top_categories(read_contracts(spark, data_dir, fields))


def company_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value, direct awards and date range by awarding authority for each company page."""
    fields = [schema.AUTHORITY_CODE, schema.PROCEDURE, schema.AMOUNT, schema.PUBLISHED]
    contracts = read_contracts(spark, data_dir, fields)
    return pages.company_buyers(
        awards.awards(read_recipients(spark, data_dir), contracts)
    )


def published_authority_page(
    spark: SparkSession,
    data_dir: str,
    published: str | None = None,
    region: str = "VEN",
    authority: str | None = None,
) -> DataFrame:
    """List contracts for an authority's page, newest first, reading only one region's files.

    `published` is the path to a `regional_contracts` table. If omitted, the table is first
    published from `data_dir`. `authority` defaults to the one with the most contracts in the region.
    """
    table_dir = resolve_output_folder(spark, published)
    if not published:
        regional_contracts(spark, data_dir, table_dir.path)
    contracts = read_region(table_dir, region)
    if authority is None:
        authority = pages.get_top_authority(contracts)
    return pages.authority_contracts(contracts, authority)
