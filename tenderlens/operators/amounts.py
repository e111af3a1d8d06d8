"""Contract value distributions and reconciliation against declared totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.lots import (
    DIRECT_AWARD_LIMIT_EUROS,
    LARGE_DIRECT_AWARD_EUROS,
    get_authority_id,
    is_call_off,
    is_direct_award,
)
from tenderlens.functions.measures import percent, total
from tenderlens.functions.text import holds
from tenderlens.schema import AMOUNT, FRAMEWORK, TENDER_AMOUNT, YEAR
from tenderlens.storage.workspace import materialize

# A HyperLogLog sketch with 2^14 buckets has a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def amount_bands(contracts: DataFrame) -> DataFrame:
    """Compare direct awards with other contracts by count, value and lots over three thresholds."""
    amount = F.col(AMOUNT)
    is_large = amount > LARGE_DIRECT_AWARD_EUROS
    return contracts.groupBy(is_direct_award().alias("is_direct")).agg(
        F.count("*").alias("lots"),
        total(amount).alias("euros"),
        F.count_if(amount > DIRECT_AWARD_LIMIT_EUROS).alias("over_140k"),
        F.count_if(amount > 1_000_000).alias("over_1m"),
        F.count_if(is_large).alias("over_100m"),
        total(F.when(is_large, amount)).alias("euros_over_100m"),
    )


def top_lot_concentration(contracts: DataFrame, k: int = 10) -> DataFrame:
    """Return one row with the value of the top k contracts, the overall total and their share."""
    amounts = materialize(contracts.select(AMOUNT).dropna())
    top_amounts = (
        amounts.orderBy(F.desc(AMOUNT)).limit(k).select(F.col(AMOUNT).alias("top"))
    )
    totals = amounts.unionByName(top_amounts, allowMissingColumns=True).agg(
        total("top").alias("top_euros"), total(AMOUNT).alias("total_euros")
    )
    return totals.withColumn("pct", percent(F.col("top_euros"), F.col("total_euros")))


def tender_reconciliation(contracts: DataFrame) -> DataFrame:
    """Reconcile each tender's declared value and lot count with its contracts."""
    lot_euros = F.col("lot_euros")
    tender_euros = F.col("tender_euros")
    status = (
        F.when(lot_euros == tender_euros, "equal")
        .when(lot_euros > tender_euros, "lots_above")
        .when(lot_euros < tender_euros, "lots_below")
        .otherwise("unknown")
    )
    return (
        contracts.dropna(subset="numero_gara")
        .groupBy("numero_gara")
        .agg(
            F.count("*").alias("lots"),
            F.max("n_lotti_componenti").alias("declared_lots"),
            F.sum(AMOUNT).alias("lot_euros"),
            F.max(TENDER_AMOUNT).alias("tender_euros"),
            F.count_distinct(TENDER_AMOUNT).alias("distinct_totals"),
        )
        .withColumn("status", status)
    )


def framework_call_offs(contracts: DataFrame) -> DataFrame:
    """Aggregate call-offs per framework agreement and compare their total with its value."""
    contracts = materialize(
        contracts.select("cig", FRAMEWORK, get_authority_id(), AMOUNT)
    )
    call_off_totals = (
        contracts.filter(is_call_off())
        .groupBy(F.col(FRAMEWORK).alias("framework_cig"))
        .agg(
            F.count("*").alias("call_offs"),
            F.count_distinct("authority_id").alias("authorities"),
            total(AMOUNT).alias("call_off_euros"),
        )
    )
    frameworks = contracts.select(
        F.col("cig").alias("framework_cig"),
        F.lit(True).alias("framework_found"),
        F.col(AMOUNT).alias("framework_euros"),
    )
    return (
        call_off_totals.join(frameworks, "framework_cig", "left")
        .fillna({"framework_found": False})
        .withColumn(
            "above_framework", holds(F.col("call_off_euros") > F.col("framework_euros"))
        )
    )


def distinct_recipients(company_awards: DataFrame) -> DataFrame:
    """Count awards and approximate distinct companies over a cube of `region` and year.

    Totals are computed by merging the per-group sketches, so the awards are scanned only once.
    """
    sketches = (
        company_awards.dropna(subset=YEAR)
        .groupBy("region", F.col(YEAR).alias("pub_year"))
        .agg(
            F.count("*").alias("awards"),
            F.hll_sketch_agg("company_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches.cube("region", "pub_year").agg(
        F.sum("awards").alias("awards"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies"),
    )
