"""Aggregate tables for the site's town, authority and company pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.lots import get_authority_id, is_direct_award
from tenderlens.functions.measures import total
from tenderlens.functions.values import is_municipality_code
from tenderlens.operators.joins import join_lookup
from tenderlens.operators.ranking import with_global_row_number, top_per_group
from tenderlens.schema import AMOUNT, CATEGORY, OUTCOME, PUBLISHED, TOWN
from tenderlens.storage.workspace import materialize


def town_top_recipients(
    company_awards: DataFrame, companies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top k companies per town by awarded amount, with their current names."""
    company_totals = (
        company_awards.filter(is_municipality_code(F.col(TOWN)))
        .groupBy(TOWN, "company_id")
        .agg(F.count("*").alias("lots"), total(AMOUNT).alias("euros"))
    )
    top_k = top_per_group(
        company_totals, [TOWN], [F.desc("euros"), F.asc("company_id")], k
    )
    company_names = companies.select(F.col("entity_id").alias("company_id"), "name")
    return join_lookup(top_k, company_names, "company_id", "left").select(
        TOWN, "place", "company_id", "name", "lots", "euros"
    )


def authority_top_categories(contracts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k categories per authority by amount, with their most frequent description."""
    aggregated = materialize(
        contracts.dropna(subset=CATEGORY)
        .groupBy(
            get_authority_id(),
            F.col(CATEGORY).alias("cpv8"),
            F.col("descrizione_cpv").alias("description"),
        )
        .agg(F.count("*").alias("lots"), total(AMOUNT).alias("euros"))
    )
    category_totals = (
        aggregated.dropna(subset="authority_id")
        .groupBy("authority_id", "cpv8")
        .agg(F.sum("lots").alias("lots"), total("euros").alias("euros"))
    )
    descriptions = (
        aggregated.dropna(subset="description")
        .groupBy("cpv8", "description")
        .agg(F.sum("lots").alias("uses"))
        .groupBy("cpv8")
        .agg(
            F.min_by("description", F.struct(-F.col("uses"), "description")).alias(
                "description"
            )
        )
    )
    top_k = top_per_group(
        category_totals, ["authority_id"], [F.desc("euros"), F.asc("cpv8")], k
    )
    return join_lookup(top_k, descriptions, "cpv8", "left").select(
        "authority_id", "place", "cpv8", "description", "lots", "euros"
    )


def company_buyers(awards: DataFrame) -> DataFrame:
    """Aggregate lot counts, total amount and publication date range per company and authority."""
    return (
        awards.dropna(subset=["company_id", "authority_id"])
        .groupBy("company_id", "authority_id")
        .agg(
            F.count("*").alias("lots"),
            F.count_if(is_direct_award()).alias("direct_lots"),
            F.count_if(F.col("n_recipients") > 1).alias("shared_lots"),
            total(AMOUNT).alias("euros"),
            F.min(PUBLISHED).alias("first_published"),
            F.max(PUBLISHED).alias("last_published"),
        )
    )


def get_top_authority(published: DataFrame) -> str | None:
    """Return the authority with the most published contracts (lowest ID on ties), or None."""
    counts = published.select("authority_id").dropna().groupBy("authority_id").count()
    top_row = counts.orderBy(F.desc("count"), "authority_id").first()
    return top_row and top_row.authority_id


def authority_contracts(published: DataFrame, authority_id: str | None) -> DataFrame:
    """Return an authority's published contracts, ranked in `place` newest first, nulls last."""
    columns = [
        "authority_id",
        "authority_name",
        PUBLISHED,
        "title",
        "procedure_type",
        AMOUNT,
    ]
    columns += [OUTCOME, "flagged", "last_src"]
    contracts = published.filter(F.col("authority_id") == authority_id).select(
        "cig", *columns
    )
    newest_first = [F.desc_nulls_last(PUBLISHED), F.asc("cig")]
    return with_global_row_number(contracts, newest_first).select(
        "cig", "place", *columns
    )
