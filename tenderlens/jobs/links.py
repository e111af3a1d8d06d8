"""Jobs that resolve links between lots, companies, authorities, projects and funds."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.jobs.inputs import read_bronze, read_contracts, read_recipients
from tenderlens.operators import funds, networks, projects
from tenderlens.operators.gold import FLAG_FIELDS
from tenderlens.schema import AMOUNT, AUTHORITY_CODE
from tenderlens.sources.tables import read_table, read_tables


def linked_lot_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace renewals and follow-up lots to their root lot and compute totals for each chain."""
    return networks.lot_chains(
        read_contracts(spark, data_dir, ["cig_collegamento", AMOUNT])
    )


def joint_venture_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked by joint ventures."""
    return networks.venture_networks(read_recipients(spark, data_dir))


def authority_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authority tax codes by shared registry number to reveal identity conflicts."""
    return networks.authority_groups(
        read_bronze(spark, data_dir, [AUTHORITY_CODE, "codice_ausa"])
    )


def link_projects_and_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contracts to their declared investment projects and those projects' funds."""
    contracts = read_contracts(spark, data_dir, funds.LINK_FIELDS)
    project_register = read_table(spark, data_dir, "projects")
    return funds.funding_links(
        contracts, _read_declared_funding(spark, data_dir), project_register
    )


def fund_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lots and value by fund and recipient, joining through projects and contracts."""
    contracts = read_contracts(spark, data_dir, FLAG_FIELDS)
    recipients = read_recipients(spark, data_dir)
    return funds.fund_recipients(
        contracts, _read_declared_funding(spark, data_dir), recipients
    )


def programme_links(
    spark: SparkSession, data_dir: str, fund_register: str | None = None
) -> DataFrame:
    """Link contracts to the programme items, projects and funds referenced in their own fields.

    No declarations are required, but lot data identifies only the recovery fund. To include
    cohesion funds, set `fund_register` to the path of a Parquet table of `project_id` and `fund`.
    """
    reader = spark.read.schema(projects.FUND_REGISTER_SCHEMA)
    register = reader.parquet(fund_register) if fund_register else None
    return projects.project_links(
        read_contracts(spark, data_dir, projects.LINK_FIELDS), register
    )


def _read_declared_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.declared_funding(
        *read_tables(spark, data_dir, "lot_projects", "project_funds")
    )
