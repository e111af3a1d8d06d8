"""Find transitively connected lots, companies and authority codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.lots import get_authority_id
from tenderlens.functions.measures import total
from tenderlens.operators.graphs import connected_components, star_edges, trace_roots
from tenderlens.operators.joins import join_lookup
from tenderlens.operators.partners import partner_counts
from tenderlens.schema import AMOUNT
from tenderlens.storage.workspace import materialize


def lot_chains(contracts: DataFrame) -> DataFrame:
    """Return each contract that has a parent or child contract, with its chain root and totals."""
    lots = materialize(
        contracts.select(
            F.col("cig").alias("node"),
            F.col("cig_collegamento").alias("parent"),
            AMOUNT,
        )
    )
    known_ids = lots.select(F.col("node").alias("parent"))
    links = materialize(
        join_lookup(lots.dropna(subset="parent"), known_ids, "parent", "left_semi")
    )
    descendants = trace_roots(links)
    roots = descendants.select("root").dropna().distinct()
    members = (
        descendants.union(roots.select(F.col("root").alias("node"), "root", F.lit(0)))
        .join(lots.select("node", AMOUNT), "node")
        .transform(materialize)
    )
    chain_totals = members.groupBy("root").agg(
        F.count("*").alias("chain_lots"), total(AMOUNT).alias("chain_euros")
    )
    return join_lookup(members, chain_totals, "root", "left").select(
        F.col("node").alias("cig"),
        F.col("root").alias("root_cig"),
        F.col("depth").cast("int"),
        "chain_lots",
        "chain_euros",
        F.col("root").isNull().alias("loops"),
    )


def venture_networks(recipients: DataFrame) -> DataFrame:
    """Return the network and direct partner count of each company with a joint-venture partner."""
    in_venture = (F.col("recipient_kind") == "company") & (
        F.col("is_lead") | F.col("is_member")
    )
    members = materialize(
        recipients.filter(in_venture).selectExpr("cig AS group", "code AS member")
    )
    networks = connected_components(star_edges(members)).toDF(
        "company_id", "network_id"
    )
    network_sizes = networks.groupBy("network_id").agg(
        F.count("*").alias("network_size")
    )
    partners = partner_counts(members).withColumnRenamed("member", "company_id")
    return join_lookup(
        networks.join(partners, "company_id"), network_sizes, "network_id"
    ).select("company_id", "network_id", "network_size", "partners")


def authority_groups(bronze: DataFrame) -> DataFrame:
    """Group authority IDs that are connected through shared registry numbers."""
    registry_links = materialize(
        bronze.select(get_authority_id(), "codice_ausa")
        .distinct()
        .dropna(subset="authority_id")
    )
    members = registry_links.dropna().toDF("member", "group")
    components = connected_components(star_edges(members)).toDF(
        "authority_id", "group_id"
    )
    # Attribute each registry number to its minimum authority ID so it is counted only once.
    registry_counts = (
        members.groupBy("group")
        .agg(F.min("member").alias("authority_id"))
        .groupBy("authority_id")
        .agg(F.count("*").alias("numbers"))
    )
    authorities = materialize(
        registry_links.select("authority_id")
        .distinct()
        .join(registry_counts, "authority_id", "left")
        .join(components, "authority_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "authority_id"))
        .fillna({"numbers": 0})
    )
    group_sizes = authorities.groupBy("group_id").agg(
        F.count("*").alias("tax_codes"), F.sum("numbers").alias("registry_numbers")
    )
    return join_lookup(authorities, group_sizes, "group_id").select(
        "authority_id", "group_id", "tax_codes", "registry_numbers"
    )
