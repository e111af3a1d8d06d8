"""Statistical signals, each with a peer benchmark. None of them is proof of wrongdoing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.lots import (
    DIRECT_AWARD_LIMIT_EUROS,
    DIRECT_WORKS_LIMIT_EUROS,
    UTILITIES_LIMIT_EUROS,
    UTILITIES_WORKS_LIMIT_EUROS,
    get_authority_id,
    is_call_off,
    is_direct_award,
)
from tenderlens.functions.measures import total
from tenderlens.operators.awards import real_winners
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize

THRESHOLD_FIELDS = (
    schema.AUTHORITY_CODE,
    schema.YEAR,
    schema.PROCEDURE,
    schema.AMOUNT,
    schema.FRAMEWORK,
    schema.CONTRACT_TYPE,
    "settore",
    "flag_urgenza",
)


def with_peer_mean(
    df: DataFrame, keys: Sequence[str], share_col: str, mean_col: str
) -> DataFrame:
    """Add `peers`, the number of other rows in the group, and their mean share as `mean_col`.

    The leave-one-out mean subtracts each row from its group's sum, avoiding a self-join. Summing
    decimals makes the result independent of row order.
    """
    df = materialize(df).withColumn("peer_group", F.struct(*keys))
    decimal_share = F.col(share_col).cast("decimal(26,24)")
    group_totals = df.groupBy("peer_group").agg(
        (F.count("*") - 1).alias("peers"), F.sum(decimal_share).alias("group_sum")
    )
    peer_mean = F.try_divide(
        (F.col("group_sum") - decimal_share).cast("double"), "peers"
    )
    joined = join_lookup(df, group_totals, "peer_group")
    return joined.withColumn(mean_col, peer_mean).drop("peer_group", "group_sum")


def direct_award_shares(contracts: DataFrame) -> DataFrame:
    """Compute the direct award share and regional peer mean per authority, `region` and year."""
    shares = (
        contracts.groupBy(
            get_authority_id(), "region", F.col(schema.YEAR).alias("pub_year")
        )
        .agg(
            F.count("*").alias("lots"),
            F.count_if(is_direct_award()).alias("direct_lots"),
        )
        .dropna()
        .withColumn("direct_share", F.col("direct_lots") / F.col("lots"))
    )
    return with_peer_mean(shares, ["region", "pub_year"], "direct_share", "peer_share")


def supplier_concentration(awards: DataFrame) -> DataFrame:
    """Compute the top supplier's share of the awarded amount per authority and year.

    A lot's amount is split evenly among its recipients to avoid double-counting shared lots.
    """
    amount = F.col(schema.AMOUNT)
    company_totals = (
        awards.filter(amount > 0)
        .dropna(subset=["authority_id", "company_id", schema.YEAR])
        .groupBy("authority_id", F.col(schema.YEAR).alias("pub_year"), "company_id")
        .agg(F.sum(amount.cast("double") / F.col("n_recipients")).alias("worth"))
    )
    shares = company_totals.groupBy("authority_id", "pub_year").agg(
        F.count("*").alias("companies"),
        F.sum("worth").alias("euros"),
        (F.max("worth") / F.sum("worth")).alias("top_share"),
    )
    return with_peer_mean(shares, ["pub_year"], "top_share", "peer_top_share").drop(
        "peers"
    )


def explain_direct_awards(contracts: DataFrame, winners: DataFrame) -> DataFrame:
    """Return direct awards, with an `explanation` for those above the legal limit.

    The first matching rule applies: `framework` (a call-off), `in_house` (won by a public body),
    `exempt` (urgent, or within the higher limits for works and utilities), otherwise `unexplained`.
    """
    in_house_lots = (
        real_winners(winners)
        .filter(F.col("tipo_soggetto") == schema.PUBLIC_BODY)
        .select("cig", F.lit(True).alias("is_in_house"))
        .distinct()
    )
    amount = F.col(schema.AMOUNT)
    is_works = F.col(schema.CONTRACT_TYPE) == schema.WORKS
    is_utility = F.col("settore") == schema.UTILITIES
    exemption_limit = (
        F.when(is_utility & is_works, UTILITIES_WORKS_LIMIT_EUROS)
        .when(is_utility, UTILITIES_LIMIT_EUROS)
        .when(is_works, DIRECT_WORKS_LIMIT_EUROS)
    )
    is_exempt = (F.col("flag_urgenza") == "1") | (amount <= exemption_limit)
    explanation = (
        F.when(is_call_off(), "framework")
        .when(F.col("is_in_house"), "in_house")
        .when(is_exempt, "exempt")
        .otherwise("unexplained")
    )
    return (
        contracts.filter(is_direct_award())
        .join(in_house_lots, "cig", "left")
        .withColumn(
            "explanation", F.when(amount > DIRECT_AWARD_LIMIT_EUROS, explanation)
        )
        .drop("is_in_house")
    )


def threshold_signal(direct_awards: DataFrame) -> DataFrame:
    """Count the output of `explain_direct_awards` by explanation, per authority and year.

    The unexplained share is benchmarked against the mean of the other authorities in the same year.
    """
    explanation = F.col("explanation")
    reasons = ("framework", "in_house", "exempt", "unexplained")
    unexplained_amount = F.when(explanation == "unexplained", F.col(schema.AMOUNT))
    shares = (
        direct_awards.groupBy(get_authority_id(), F.col(schema.YEAR).alias("pub_year"))
        .agg(
            F.count("*").alias("direct_lots"),
            F.count(explanation).alias("over_limit_lots"),
            *[
                F.count_if(explanation == reason).alias(f"{reason}_lots")
                for reason in reasons
            ],
            total(unexplained_amount).alias("unexplained_euros"),
        )
        .dropna(subset="authority_id")
        .withColumn(
            "unexplained_share", F.col("unexplained_lots") / F.col("direct_lots")
        )
    )
    return with_peer_mean(shares, ["pub_year"], "unexplained_share", "peer_share")
