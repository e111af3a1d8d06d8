"""Jobs that compute statistical signals and train models. Results are not proof of wrongdoing."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens import schema
from tenderlens.jobs.inputs import read_clean_winners, read_contracts, read_recipients
from tenderlens.operators import models, signals
from tenderlens.operators.awards import awards
from tenderlens.operators.gold import with_region
from tenderlens.sources.tables import read_table


def direct_award_peer_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each authority's yearly direct award share with the mean of others in its region."""
    fields = [schema.AUTHORITY_CODE, schema.SECTION, schema.YEAR, schema.PROCEDURE]
    contracts = read_contracts(spark, data_dir, fields)
    region_codes = read_table(spark, data_dir, "region_codes")
    return signals.direct_award_shares(with_region(contracts, region_codes))


def direct_award_threshold_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unexplained direct awards above 140,000 euros by authority and year.

    Call-offs, in-house awards and recorded legal exemptions are counted separately. Not every
    lawful exemption is recorded, so an unexplained award merits review but does not prove a breach.
    """
    contracts = read_contracts(spark, data_dir, signals.THRESHOLD_FIELDS)
    classified = signals.explain_direct_awards(
        contracts, read_clean_winners(spark, data_dir)
    )
    return signals.threshold_signal(classified)


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top supplier's share of each authority's yearly value and compare with peers."""
    contracts = read_contracts(
        spark, data_dir, [schema.AUTHORITY_CODE, schema.YEAR, schema.AMOUNT]
    )
    return signals.supplier_concentration(
        awards(read_recipients(spark, data_dir), contracts)
    )


def predict_missing_cpv(
    spark: SparkSession, data_dir: str, holdout_from: int
) -> DataFrame:
    """Predict the CPV division from the title for unlabelled lots and the holdout set.

    Lots from the year `holdout_from` onward form the holdout set and are excluded from training.
    """
    contracts = read_contracts(
        spark, data_dir, [schema.TITLE, schema.CATEGORY, schema.YEAR]
    )
    return models.predict_divisions(contracts, holdout_from)


def expected_lot_amount(
    spark: SparkSession, data_dir: str, score_from: int
) -> DataFrame:
    """Train a model of lot amounts and compare each new lot's amount with its prediction.

    Lots from the year `score_from` onward are scored as new and are excluded from training.
    """
    fields = [
        schema.AMOUNT,
        schema.YEAR,
        schema.PROCEDURE,
        schema.CONTRACT_TYPE,
        schema.CATEGORY,
    ]
    return models.expected_amounts(read_contracts(spark, data_dir, fields), score_from)


def authority_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authorities by the categories they purchase, for peer comparison."""
    contracts = read_contracts(
        spark, data_dir, [schema.AUTHORITY_CODE, schema.CATEGORY]
    )
    return models.peer_groups(contracts)
