"""Jobs that analyze the distribution of contract values and detect implausible amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.jobs.inputs import read_bronze, read_contracts, read_recipients
from tenderlens.operators import amounts, entry_errors, gold
from tenderlens.operators.awards import company_awards
from tenderlens.operators.contracts import merge_contracts
from tenderlens.operators.quantiles import estimated_percentiles
from tenderlens.sources.tables import read_optional_table, read_table


def amount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag very large direct awards and lots exceeding their tender amount, before aggregation."""
    return gold.amount_flags(read_contracts(spark, data_dir, gold.FLAG_FIELDS))


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare direct awards with all other procedures by lot count, total value and amount band."""
    return amounts.amount_bands(
        read_contracts(spark, data_dir, [schema.PROCEDURE, schema.AMOUNT])
    )


def top_lot_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten largest lots' share of total tendered value."""
    return amounts.top_lot_concentration(
        read_contracts(spark, data_dir, [schema.AMOUNT])
    )


def tender_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tender's declared value (repeated on every lot) with the sum of its lots."""
    fields = ["numero_gara", "n_lotti_componenti", schema.AMOUNT, schema.TENDER_AMOUNT]
    return amounts.tender_reconciliation(read_contracts(spark, data_dir, fields))


def framework_call_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each framework agreement's value with the sum of its call-offs."""
    fields = [schema.FRAMEWORK, schema.AUTHORITY_CODE, schema.AMOUNT]
    return amounts.framework_call_offs(read_contracts(spark, data_dir, fields))


def classify_amount_outliers(
    spark: SparkSession,
    data_dir: str,
    giant_euros: int = entry_errors.OUTLIER_THRESHOLD_EUROS,
) -> DataFrame:
    """Classify outlier amounts as entry errors or genuine, so totals can exclude only errors."""
    bronze = read_bronze(spark, data_dir, entry_errors.EVIDENCE_FIELDS)
    award_values = read_optional_table(spark, data_dir, "award_values")
    return entry_errors.score_amount_outliers(
        bronze, merge_contracts(bronze), award_values, giant_euros
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of lot value per procedure and year."""
    contracts = read_contracts(
        spark, data_dir, [schema.PROCEDURE, schema.YEAR, schema.AMOUNT]
    )
    keys = [
        F.col(schema.PROCEDURE).alias("procedure_type"),
        F.col(schema.YEAR).alias("pub_year"),
    ]
    return estimated_percentiles(contracts, keys, schema.AMOUNT)


def approx_distinct_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of winning companies per region and year, with totals for both."""
    contracts = read_contracts(spark, data_dir, [schema.SECTION, schema.YEAR])
    regional = gold.with_region(contracts, read_table(spark, data_dir, "region_codes"))
    return amounts.distinct_recipients(
        company_awards(read_recipients(spark, data_dir), regional)
    )
