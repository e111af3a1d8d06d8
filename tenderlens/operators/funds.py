"""Link funds to the projects they finance, their contracts and the contract recipients.

A contract is linked to its declared projects and to every fund with a grant to one of those
projects. Values that are not exactly one project code are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.lots import get_authority_id, is_direct_award, is_flagged
from tenderlens.functions.measures import total
from tenderlens.functions.text import clean
from tenderlens.functions.values import is_cup, to_amount
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize

LINK_FIELDS = (schema.AUTHORITY_CODE, schema.YEAR, schema.AMOUNT, "flag_pnrr_pnc")


def declared_funding(lot_projects: DataFrame, project_funds: DataFrame) -> DataFrame:
    """Return one row per declared `cig`, project `cup` and `fund` (null if the project has none).

    `grants` and `granted_euros` are the fund's totals for the whole project.
    """
    cig, cup, fund = (clean(F.col(name)).alias(name) for name in ("cig", "cup", "fund"))
    declared_projects = (
        lot_projects.select(cig, cup).filter(is_cup(F.col("cup"))).distinct()
    )
    grant_totals = (
        project_funds.select(cup, fund, to_amount(F.col("amount")).alias("amount"))
        .dropna(subset="fund")
        .groupBy("cup", "fund")
        .agg(F.count("*").alias("grants"), total("amount").alias("granted_euros"))
    )
    return join_lookup(declared_projects, grant_totals, "cup", "left")


def funding_links(
    contracts: DataFrame, funding: DataFrame, projects: DataFrame
) -> DataFrame:
    """Join `declared_funding` to known contracts and add project titles from the registry.

    `flagged_recovery` is the contract's self-reported recovery funding flag, which may disagree
    with the grant data.
    """
    project_lookup = projects.select(
        "cup",
        F.lit(True).alias("registered"),
        clean(F.col("title")).alias("project_title"),
    )
    lots = contracts.select(
        "cig",
        get_authority_id(),
        F.col(schema.YEAR).alias("pub_year"),
        schema.AMOUNT,
        F.col("flag_pnrr_pnc").eqNullSafe("1").alias("flagged_recovery"),
    )
    joined = join_lookup(
        join_lookup(funding, project_lookup, "cup", "left"), lots, "cig"
    )
    return joined.fillna({"registered": False, "grants": 0, "granted_euros": 0})


def fund_recipients(
    contracts: DataFrame, funding: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Aggregate contract counts and allocated amounts by fund, recipient kind and company.

    A contract counts once, at full value, in each of its funds, and its amount is split evenly
    among its recipients. Contracts without recipients get the kind `none`. Only companies are
    identified.
    """
    company_id = F.when(F.col("recipient_kind") == "company", F.col("code")).alias(
        "company_id"
    )
    recipient_counts = materialize(
        recipients.groupBy("cig", "recipient_kind", company_id).count()
    )
    lots = contracts.join(
        recipient_counts.groupBy("cig").agg(F.sum("count").alias("among")),
        "cig",
        "left",
    )
    lot_funds = funding.select("cig", "fund").dropna().distinct()
    funded_lots = materialize(join_lookup(lot_funds, lots, "cig"))
    awards = join_lookup(recipient_counts, funded_lots, "cig").unionByName(
        funded_lots.filter(F.col("among").isNull()).withColumn(
            "recipient_kind", F.lit("none")
        ),
        allowMissingColumns=True,
    )
    share = F.coalesce(F.col("count") / F.col("among"), F.lit(1.0))
    allocated_amount = F.coalesce(F.col(schema.AMOUNT) * share, F.lit(0.0))
    return awards.groupBy("fund", "recipient_kind", "company_id").agg(
        F.count("*").alias("lots"),
        F.count_if(is_direct_award()).alias("direct_lots"),
        F.sum(allocated_amount).alias("euros"),
        F.sum(F.when(is_flagged(), 0.0).otherwise(allocated_amount)).alias(
            "euros_unflagged"
        ),
    )
