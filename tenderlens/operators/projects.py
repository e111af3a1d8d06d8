"""Link contracts to investment projects and funds, matching on codes and never on names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.lots import get_authority_id
from tenderlens.functions.measures import total
from tenderlens.functions.tax_codes import is_vat_code
from tenderlens.functions.text import matches
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize

RECOVERY_FUND = "PNRR_PNC"
FUND_REGISTER_SCHEMA = "project_id string, fund string"

LINK_FIELDS = (
    schema.AUTHORITY_CODE,
    schema.YEAR,
    schema.AMOUNT,
    schema.TITLE,
    "oggetto_gara",
    "cui_programma",
    "flag_pnrr_pnc",
)

# Item code in an authority's spending programme (CUI): type (works, services or supplies), the
# authority's VAT code, year and serial number.
_PROGRAMME_ITEM_PATTERN = "[LSF][0-9]{11}20[0-9]{2}[0-9]{5}"
# Public investment project code (CUP), as it appears in titles.
_PROJECT_PATTERN = "(?<![A-Z0-9])[A-Z][0-9]{2}[A-Z][0-9]{11}(?![A-Z0-9])"


def project_links(
    contracts: DataFrame, fund_register: DataFrame | None = None
) -> DataFrame:
    """Return one row per contract and linked programme item, project or fund.

    `evidence` records the source of the link. A contract links to a fund by its `own flag`, via a
    project in the optional `fund register`, or via a `shared project` in which another contract is
    flagged. `linked_lots` and `linked_euros` aggregate all contracts with the same link.
    """
    contract_cols = ["cig", "authority_id", "pub_year", schema.AMOUNT]
    direct = materialize(
        contracts.select(
            "cig",
            get_authority_id(),
            F.col(schema.YEAR).alias("pub_year"),
            schema.AMOUNT,
            F.inline(_direct_links()),
        )
    )
    is_fund = F.col("link_type") == "fund"
    projects = direct.filter(~is_fund).select(
        *contract_cols, F.col("link_id").alias("project_id")
    )
    project_funds = projects.join(
        direct.filter(is_fund).select("cig", "link_id"), "cig"
    ).select("project_id", "link_id", F.lit("shared project").alias("evidence"))
    if fund_register is not None:
        registered_funds = fund_register.select(
            "project_id", "fund", F.lit("fund register")
        )
        project_funds = project_funds.union(registered_funds.dropna())
    indirect = projects.join(project_funds.distinct(), "project_id").select(
        *contract_cols, F.lit("fund").alias("link_type"), "link_id", "evidence"
    )
    best_evidence = F.min_by(
        "evidence", F.struct(F.col("evidence") != "own flag", "evidence")
    )
    links = materialize(
        direct.unionByName(indirect)
        .groupBy(*contract_cols, F.struct("link_type", "link_id").alias("link"))
        .agg(best_evidence.alias("evidence"))
    )
    totals = links.groupBy("link").agg(
        F.count("*").alias("linked_lots"), total(schema.AMOUNT).alias("linked_euros")
    )
    return join_lookup(links, totals, "link").select(
        "cig", "link.*", "evidence", *contract_cols[1:], "linked_lots", "linked_euros"
    )


def _direct_links() -> Column:
    cui = F.col("cui_programma")
    is_valid_cui = matches(cui, _PROGRAMME_ITEM_PATTERN) & is_vat_code(
        F.substring(cui, 2, 11)
    )
    field_links = F.array(
        F.when(is_valid_cui, _link_struct("programme item", cui, "programme code")),
        F.when(
            F.col("flag_pnrr_pnc") == "1",
            _link_struct("fund", F.lit(RECOVERY_FUND), "own flag"),
        ),
    )
    titles = F.concat_ws(" ", schema.TITLE, "oggetto_gara")
    cup_codes = F.array_distinct(
        F.regexp_extract_all(titles, F.lit(_PROJECT_PATTERN), 0)
    )
    title_links = F.transform(
        cup_codes, lambda code: _link_struct("project", code, "code in title")
    )
    return F.concat(F.array_compact(field_links), title_links)


def _link_struct(link_type: str, link_id: Column, evidence: str) -> Column:
    return F.struct(
        F.lit(link_type).alias("link_type"),
        link_id.alias("link_id"),
        F.lit(evidence).alias("evidence"),
    )
