"""Pre-release jobs that report coverage and gaps in the published tables."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.jobs.inputs import read_bronze, read_contracts, read_recipients
from tenderlens.operators import coverage
from tenderlens.schema import AMOUNT, PUBLISHED, YEAR
from tenderlens.sources.tables import read_table


def publication_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check monthly and delta files for months with no source file or no contracts."""
    return coverage.month_coverage(read_bronze(spark, data_dir, [PUBLISHED]))


def recipient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly value by recipient type: company, person, unvalidated code or none."""
    contracts = read_contracts(spark, data_dir, [YEAR, AMOUNT])
    return coverage.recipient_coverage(contracts, read_recipients(spark, data_dir))


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup of procedure, outcome and other codes, showing missing or ambiguous labels."""
    return coverage.code_labels(read_table(spark, data_dir, "lots"))
