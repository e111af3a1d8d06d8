"""Gold tables served to the public site. None of them contains a personal tax code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.lots import (
    get_authority_id,
    exceeds_tender_amount,
    is_flagged,
    is_large_direct_award,
)
from tenderlens.functions.measures import total
from tenderlens.functions.tax_codes import hide_personal_codes
from tenderlens.functions.values import is_municipality_code
from tenderlens.operators.joins import join_lookup
from tenderlens.operators.lot_profile import format_checks, main_row_audit
from tenderlens.operators.winner_profile import join_coverage

NO_REGION = "NONE"

# Contract fields required by each type of table.
FLAG_FIELDS = (schema.AMOUNT, schema.TENDER_AMOUNT, schema.PROCEDURE)
SUMMARY_FIELDS = (*FLAG_FIELDS, schema.YEAR)
REGIONAL_FIELDS = (
    *FLAG_FIELDS,
    schema.SECTION,
    schema.AUTHORITY_CODE,
    schema.AUTHORITY_NAME,
    schema.TOWN,
    schema.PUBLISHED,
    schema.TITLE,
    schema.CATEGORY,
    schema.OUTCOME,
)
# Raw lot columns read by the quality report.
QUALITY_COLUMNS = (
    "src",
    "cig",
    schema.MAIN_FLAG,
    schema.CATEGORY,
    schema.TOWN,
    schema.PUBLISHED,
    schema.TITLE,
    schema.OUTCOME,
    "tipo_appalto_riservato",
)


def amount_flags(contracts: DataFrame) -> DataFrame:
    """Return contract amounts with plausibility flags, without dropping or correcting any."""
    return contracts.select(
        "cig",
        schema.AMOUNT,
        schema.TENDER_AMOUNT,
        is_large_direct_award().alias("large_direct_award"),
        exceeds_tender_amount().alias("lot_above_tender"),
        is_flagged().alias("flagged"),
    )


def municipality_totals(contracts: DataFrame) -> DataFrame:
    """Aggregate by municipality, year and procedure. Malformed codes are grouped under null."""
    municipality = F.col(schema.TOWN)
    return _totals(
        contracts,
        F.when(is_municipality_code(municipality), municipality).alias(schema.TOWN),
    )


def authority_totals(contracts: DataFrame) -> DataFrame:
    """Aggregate by authority, year and procedure, excluding authorities with no publishable ID."""
    return _totals(contracts, get_authority_id()).dropna(subset="authority_id")


def company_totals(company_awards: DataFrame) -> DataFrame:
    """Aggregate by company, year and procedure, crediting each winner with the full lot amount."""
    return _totals(company_awards, F.col("company_id"))


def with_region(contracts: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Add the `region` code for each row's regional section, defaulting to `NONE`."""
    regions = region_codes.select(schema.SECTION, F.col("region_code").alias("region"))
    return join_lookup(contracts, regions, schema.SECTION, "left").fillna(
        {"region": NO_REGION}
    )


def regional_contracts(contracts: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Build the public view of each contract, redacting personal tax codes from free text."""
    return with_region(contracts, region_codes).select(
        "cig",
        "region",
        get_authority_id(),
        hide_personal_codes(F.col(schema.AUTHORITY_NAME)).alias("authority_name"),
        schema.TOWN,
        schema.PUBLISHED,
        hide_personal_codes(F.col(schema.TITLE)).alias("title"),
        F.col(schema.CATEGORY).alias("cpv8"),
        F.col(schema.PROCEDURE).alias("procedure_type"),
        schema.AMOUNT,
        schema.OUTCOME,
        is_flagged().alias("flagged"),
        "last_src",
    )


def search_index(entities: DataFrame) -> DataFrame:
    """Index named entities by first letter (or `OTHER`), redacting personal tax codes."""
    initial = F.substring("name", 1, 1)
    prefix = F.when(initial.between("A", "Z"), initial).otherwise("OTHER")
    redacted = entities.dropna(subset="name").withColumn(
        "name", hide_personal_codes(F.col("name"))
    )
    return redacted.select(prefix.alias("prefix"), "name", "entity_type", "entity_id")


def quality_report(
    lots: DataFrame, winners: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Count data quality issues in each file's raw rows, and implausible contracts overall."""
    overall_counts = contracts.agg(
        F.lit("all").alias("src"),
        F.count_if(is_large_direct_award()).alias("large_direct_award"),
        F.count_if(exceeds_tender_amount()).alias("lot_above_tender"),
        F.count("*").alias("contracts"),
    )
    return (
        _unpivot_checks(format_checks(lots))
        .union(
            _unpivot_checks(main_row_audit(lots).select("src", "no_main", "many_main"))
        )
        .union(_unpivot_checks(join_coverage(winners, lots).drop("pct_found")))
        .union(_unpivot_checks(overall_counts))
    )


def _totals(contracts: DataFrame, entity_id: Column) -> DataFrame:
    """Aggregate lot counts and amounts by entity, year and procedure.

    Tender amounts are not summed because they are repeated on every lot of the tender.
    """
    amount = F.col(schema.AMOUNT)
    return contracts.groupBy(
        entity_id,
        F.col(schema.YEAR).alias("pub_year"),
        F.col(schema.PROCEDURE).alias("procedure_type"),
    ).agg(
        F.count("*").alias("lots"),
        total(amount).alias("euros"),
        F.count_if(is_flagged()).alias("flagged_lots"),
        total(F.when(~is_flagged(), amount)).alias("euros_unflagged"),
    )


def _unpivot_checks(counts: DataFrame) -> DataFrame:
    unpivoted = counts.unpivot("src", None, "check_name", "n")
    return unpivoted.select("check_name", F.col("src").alias("scope"), "n")
