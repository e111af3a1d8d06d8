"""Detect data entry errors among outlier amounts using auditable rules.

No single field is conclusive, so each outlier is scored on weighted evidence for and against an
error. Only scores that reach the threshold yield `entry_error`; uncertain amounts stay in totals.
Magnitude counts once and is never sufficient: another record must contradict the amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.lots import (
    get_authority_id,
    is_call_off,
    is_large_direct_award,
)
from tenderlens.functions.text import clean
from tenderlens.functions.values import to_amount
from tenderlens.operators.contracts import versions
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize

OUTLIER_THRESHOLD_EUROS = 10_000_000
ERROR_SCORE_THRESHOLD = 2

EVIDENCE_FIELDS = (
    schema.AMOUNT,
    schema.TENDER_AMOUNT,
    schema.PROCEDURE,
    schema.AUTHORITY_CODE,
    schema.FRAMEWORK,
    "importo_sicurezza",
    "modalita_realizzazione",
)


def score_amount_outliers(
    bronze: DataFrame,
    contracts: DataFrame,
    reports: DataFrame,
    threshold_euros: int = OUTLIER_THRESHOLD_EUROS,
) -> DataFrame:
    """Return contracts of at least `threshold_euros` with `evidence`, `error_score` and `verdict`.

    `reports` contains the signed values of lots. These can also be mistyped, so the maximum is
    used. `counted_euros` is the value to include in totals: zero for errors, otherwise the amount.
    """
    rules = _evidence_rules()
    score = sum(
        F.when(condition, weight).otherwise(0) for weight, condition in rules.values()
    )
    matched_rules = [F.when(condition, name) for name, (_, condition) in rules.items()]
    is_error = F.col("error_score") >= ERROR_SCORE_THRESHOLD
    verdict = F.when(is_error, "entry_error").when(
        F.col("error_score") > 0, "undecided"
    )
    return (
        _enrich_outliers(bronze, contracts, threshold_euros)
        .join(_signed_values(reports), "cig", "left")
        .select(
            "cig",
            "authority_id",
            F.col(schema.PROCEDURE).alias("procedure_type"),
            schema.AMOUNT,
            F.col("typical").cast("decimal(18,2)").alias("typical_euros"),
            "signed_euros",
            F.concat_ws(",", *matched_rules).alias("evidence"),
            score.alias("error_score"),
        )
        .withColumn("verdict", verdict.otherwise("plausible"))
        .withColumn(
            "counted_euros", F.when(is_error, 0).otherwise(F.col(schema.AMOUNT))
        )
    )


def _evidence_rules() -> dict[str, tuple[int, Column]]:
    """Map each rule name to (weight, condition). Negative weights suggest a correct amount."""
    amount = F.col(schema.AMOUNT)
    tender_amount = F.col(schema.TENDER_AMOUNT)
    is_procedure_outlier = (amount >= F.col("typical") * 1000) | is_large_direct_award()
    signed_amount = F.col("signed_euros")
    safety_costs = F.col("importo_sicurezza")
    return {
        "ten_times_its_tender": (
            2,
            (tender_amount > 0) & (amount >= tender_amount * 10),
        ),
        "hundred_times_another_version": (2, amount >= F.col("least_version") * 100),
        "fifty_times_its_signed_value": (2, amount >= signed_amount * 50),
        "outsized_for_its_procedure": (1, is_procedure_outlier),
        "dwarfs_its_authority": (1, amount >= F.col("ordinary_euros") * 10),
        "dwarfs_its_safety_costs": (
            1,
            (safety_costs > 0) & (amount >= safety_costs * 10_000),
        ),
        "concession": (-1, F.col("modalita_realizzazione").contains(schema.CONCESSION)),
        "safety_costs_in_scale": (-2, safety_costs * 1000 >= amount),
        "signed_value_in_scale": (-2, signed_amount * 5 >= amount),
        "call_offs_in_scale": (-2, F.col("called_euros") * 10 >= amount),
    }


def _signed_values(reports: DataFrame) -> DataFrame:
    values = reports.select(clean(F.col("cig")), to_amount(F.col("amount"))).toDF(
        "cig", "euros"
    )
    return (
        values.filter(F.col("euros") > 0)
        .groupBy("cig")
        .agg(F.max("euros").alias("signed_euros"))
    )


def _enrich_outliers(
    bronze: DataFrame, contracts: DataFrame, threshold_euros: int
) -> DataFrame:
    amount = F.col(schema.AMOUNT)
    priced_contracts = materialize(
        contracts.filter(amount > 0).select("*", get_authority_id())
    )
    procedure_geomeans = priced_contracts.groupBy(schema.PROCEDURE).agg(
        F.exp(F.avg(F.ln(amount))).alias("typical")
    )
    # Exclude outliers from authority totals so that two errors cannot mask each other.
    authority_totals = (
        priced_contracts.filter(amount < threshold_euros)
        .groupBy("authority_id")
        .agg(F.sum(amount).alias("ordinary_euros"))
    )
    call_off_totals = (
        priced_contracts.filter(is_call_off())
        .groupBy(F.col(schema.FRAMEWORK).alias("cig"))
        .agg(F.sum(amount).alias("called_euros"))
    )
    min_version_amounts = (
        versions(bronze)
        .filter(amount > 0)
        .groupBy("cig")
        .agg(F.min(amount).alias("least_version"))
    )
    return (
        priced_contracts.filter(amount >= threshold_euros)
        .join(min_version_amounts, "cig", "left")
        .join(call_off_totals, "cig", "left")
        .transform(join_lookup, authority_totals, "authority_id", "left")
        .transform(join_lookup, procedure_geomeans, schema.PROCEDURE, "left")
    )
