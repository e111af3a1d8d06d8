"""Silver recipients and entities, and the awards that link them to contracts.

Records are linked on validated codes only, never on names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions import tax_codes
from tenderlens.functions.files import file_order
from tenderlens.functions.lots import get_authority_id
from tenderlens.functions.measures import latest_non_null, total
from tenderlens.functions.text import clean, holds
from tenderlens.functions.values import is_cig
from tenderlens.operators.contracts import last_src
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize


def real_winners(winners: DataFrame) -> DataFrame:
    """Drop invalid CIGs and qualification lenders from cleaned winners; add a repaired `code`."""
    is_recipient = ~holds(F.col("ruolo").isin(*schema.LENDING_ROLES))
    valid_winners = winners.filter(is_cig(F.col("cig")) & is_recipient)
    return valid_winners.withColumn("code", _pushdown_barrier(_repaired_code()))


def recipients(winners: DataFrame) -> DataFrame:
    """Return one row per lot and recipient from cleaned winners. Contains personal tax codes."""
    code, role = F.col("code"), F.col("ruolo")
    deduplicated = (
        real_winners(winners)
        .withColumn("file_order", file_order(F.col("src")))
        .groupBy("cig", "code")
        .agg(
            F.bool_or(role.eqNullSafe(schema.VENTURE_LEAD)).alias("is_lead"),
            F.bool_or(role.eqNullSafe(schema.VENTURE_MEMBER)).alias("is_member"),
            latest_non_null("denominazione", "file_order")["value"].alias("name"),
            last_src(),
        )
    )
    kind = (
        F.when(tax_codes.is_vat_code(code), "company")
        .when(tax_codes.has_personal_code_format(code), "person")
        .otherwise("unvalidated")
    )
    return deduplicated.select(
        "cig",
        "code",
        kind.alias("recipient_kind"),
        "is_lead",
        "is_member",
        "name",
        "last_src",
    )


def company_awards(lot_recipients: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per contract and winning company, with `company_id` and contract columns."""
    company_recipients = lot_recipients.filter(F.col("recipient_kind") == "company")
    return join_lookup(
        company_recipients.select("cig", F.col("code").alias("company_id")),
        contracts,
        "cig",
    )


def awards(lot_recipients: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per contract and recipient. Individuals are counted but not identified.

    Extends the contract columns with `recipient_kind`, `company_id`, `authority_id`, the lot's
    `n_recipients`, and `no_lead`, which flags joint ventures without a lead.
    """
    lot_recipients = materialize(lot_recipients.drop("name", "last_src"))
    lot_stats = lot_recipients.groupBy("cig").agg(
        F.count("*").alias("n_recipients"),
        (F.bool_or("is_member") & ~F.bool_or("is_lead")).alias("no_lead"),
    )
    awarded_contracts = contracts.select("*", get_authority_id()).join(lot_stats, "cig")
    company_id = F.when(F.col("recipient_kind") == "company", F.col("code"))
    masked_recipients = lot_recipients.select(
        "cig", "recipient_kind", company_id.alias("company_id")
    )
    return join_lookup(masked_recipients, awarded_contracts, "cig")


def select_public_columns(awards_df: DataFrame) -> DataFrame:
    """Select the publishable columns of `awards`, which exclude the raw authority code."""
    return awards_df.select(
        "cig",
        "recipient_kind",
        "company_id",
        "n_recipients",
        "no_lead",
        "authority_id",
        F.col(schema.YEAR).alias("pub_year"),
        F.col(schema.PROCEDURE).alias("procedure_type"),
        schema.AMOUNT,
    )


def authorities(lots: DataFrame) -> DataFrame:
    """Return the current row for each authority with a public ID. Accepts raw or cleaned lots."""
    names = _deduplicate_names(lots, schema.AUTHORITY_CODE, schema.AUTHORITY_NAME)
    return _build_entities("authority", names, tax_codes.authority_id(F.col("code")))


def companies(winners: DataFrame) -> DataFrame:
    """Return the current row for each winner with a valid or repairable VAT code."""
    code = F.col("code")
    names = _deduplicate_names(winners, schema.WINNER_CODE, "denominazione")
    repaired = names.withColumn("code", tax_codes.repaired(code))
    return _build_entities(
        "company", repaired, F.when(tax_codes.is_vat_code(code), code)
    )


def entities(lots: DataFrame, winners: DataFrame) -> DataFrame:
    """Union authorities and companies with their latest names. A code can appear as both."""
    return authorities(lots).unionByName(companies(winners))


def sole_traders(winners: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return published figures for companies labelled as sole traders in any cleaned winner row.

    The label only flags a code for review. The output contains no names.
    """
    flagged_companies = (
        winners.groupBy(_repaired_code().alias("company_id"))
        .agg(
            F.count_if(F.col("tipo_soggetto") == schema.SOLE_TRADER).alias(
                "sole_trader_rows"
            ),
            F.count("*").alias("winner_rows"),
            (F.count("denominazione") > 0).alias("in_search_index"),
        )
        .filter(
            F.when(
                F.col("sole_trader_rows") > 0,
                tax_codes.is_vat_code(F.col("company_id")),
            )
        )
    )
    award_totals = (
        company_awards(recipients(winners), contracts)
        .groupBy("company_id")
        .agg(F.count("*").alias("lots"), total(schema.AMOUNT).alias("euros"))
    )
    return flagged_companies.join(award_totals, "company_id", "left").fillna(0)


def _repaired_code() -> Column:
    return tax_codes.repaired(F.col(schema.WINNER_CODE))


def _pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator so the optimizer cannot inline it into pushed-down filters."""
    return F.explode(F.array(value))


def _deduplicate_names(df: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Deduplicate before cleaning and validation, since each entity repeats across many rows."""
    names = df.select(code_col, name_col, "src").distinct()
    return names.select(clean(F.col(code_col)), clean(F.col(name_col)), "src").toDF(
        "code", "name", "src"
    )


def _build_entities(entity_type: str, names: DataFrame, entity_id: Column) -> DataFrame:
    return (
        names.withColumn("entity_id", _pushdown_barrier(entity_id))
        .dropna(subset="entity_id")
        .groupBy("entity_id", "name")
        .agg(F.max(file_order(F.col("src"))).alias("file_order"))
        .groupBy(F.lit(entity_type).alias("entity_type"), "entity_id")
        .agg(
            latest_non_null("name", "file_order")["value"].alias("name"),
            F.count("name").alias("n_names"),
            last_src(),
        )
    )
