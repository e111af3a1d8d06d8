"""Schemas of the portal's files and the input tables, and labels used by business rules."""

from collections.abc import Iterable

# The columns of a lot file, in file order.
LOT_COLUMNS = (
    "cig",
    "cig_accordo_quadro",
    "numero_gara",
    "oggetto_gara",
    "importo_complessivo_gara",
    "n_lotti_componenti",
    "oggetto_lotto",
    "importo_lotto",
    "oggetto_principale_contratto",
    "stato",
    "settore",
    "luogo_istat",
    "provincia",
    "data_pubblicazione",
    "data_scadenza_offerta",
    "cod_tipo_scelta_contraente",
    "tipo_scelta_contraente",
    "cod_modalita_realizzazione",
    "modalita_realizzazione",
    "codice_ausa",
    "cf_amministrazione_appaltante",
    "denominazione_amministrazione_appaltante",
    "sezione_regionale",
    "id_centro_costo",
    "denominazione_centro_costo",
    "anno_pubblicazione",
    "mese_pubblicazione",
    "cod_cpv",
    "descrizione_cpv",
    "flag_prevalente",
    "cod_motivo_cancellazione",
    "motivo_cancellazione",
    "data_cancellazione",
    "data_ultimo_perfezionamento",
    "cod_modalita_indizione_speciali",
    "modalita_indizione_speciali",
    "cod_modalita_indizione_servizi",
    "modalita_indizione_servizi",
    "durata_prevista",
    "cod_strumento_svolgimento",
    "strumento_svolgimento",
    "flag_urgenza",
    "cod_motivo_urgenza",
    "motivo_urgenza",
    "flag_delega",
    "funzioni_delegate",
    "cf_sa_delegante",
    "denominazione_sa_delegante",
    "cf_sa_delegata",
    "denominazione_sa_delegata",
    "importo_sicurezza",
    "tipo_appalto_riservato",
    "cui_programma",
    "flag_prev_ripetizioni",
    "cod_ipotesi_collegamento",
    "ipotesi_collegamento",
    "cig_collegamento",
    "cod_esito",
    "esito",
    "data_comunicazione_esito",
    "flag_pnrr_pnc",
)

# The columns of a winners file, in file order.
WINNER_COLUMNS = (
    "cig",
    "ruolo",
    "codice_fiscale",
    "denominazione",
    "tipo_soggetto",
    "id_aggiudicazione",
)

LAYOUTS = {"lots": LOT_COLUMNS, "winners": WINNER_COLUMNS}

# The non-key columns of a lot file.
LOT_FIELDS = LOT_COLUMNS[1:]

# English aliases for the most commonly used lot columns.
AMOUNT = "importo_lotto"
AUTHORITY_CODE = "cf_amministrazione_appaltante"
AUTHORITY_NAME = "denominazione_amministrazione_appaltante"
CATEGORY = "cod_cpv"
CONTRACT_TYPE = "oggetto_principale_contratto"
FRAMEWORK = "cig_accordo_quadro"
MAIN_FLAG = "flag_prevalente"
MONTH = "mese_pubblicazione"
OUTCOME = "esito"
PROCEDURE = "tipo_scelta_contraente"
PUBLISHED = "data_pubblicazione"
SECTION = "sezione_regionale"
TENDER_AMOUNT = "importo_complessivo_gara"
TITLE = "oggetto_lotto"
TOWN = "luogo_istat"
YEAR = "anno_pubblicazione"

AUTHORITY_CODE_COLUMNS = (AUTHORITY_CODE, "cf_sa_delegante", "cf_sa_delegata")
WINNER_CODE = "codice_fiscale"

# Procedure, contract, outcome and winner labels, as they appear in the source data.
DIRECT_AWARD = "AFFIDAMENTO DIRETTO"
WORKS = "LAVORI"
UTILITIES = "SETTORI SPECIALI"
CONCESSION = "CONCESSIONE"
AWARDED = "AGGIUDICATA"
PUBLIC_BODY = "STAZIONE APPALTANTE"
SOLE_TRADER = "DITTA INDIVIDUALE"
VENTURE_LEAD = "MANDATARIA"
VENTURE_MEMBER = "MANDANTE"
LENDING_ROLES = ("IMPRESA AUSILIARIA", "SUBAPPALTATORE QUALIFICANTE")


def text_schema(columns: Iterable[str]) -> str:
    """Build an all-string DDL schema, which preserves leading zeros."""
    return ", ".join(f"{name} string" for name in columns)


def lot_type(column: str) -> str:
    """Return a lot column's data type in bronze and later layers. Codes remain strings."""
    if column.startswith("importo_"):
        return "decimal(18,2)"
    if column.startswith("data_"):
        return "date"
    return (
        "int"
        if column in ("n_lotti_componenti", YEAR, MONTH, "durata_prevista")
        else "string"
    )


TYPED_LOT_SCHEMA = ", ".join(f"{name} {lot_type(name)}" for name in LOT_COLUMNS)
CONTRACT_SCHEMA = f"{TYPED_LOT_SCHEMA}, last_src string"

TABLES = {
    "lots": text_schema([*LOT_COLUMNS, "src"]),
    "winners": text_schema([*WINNER_COLUMNS, "src"]),
    "raw_files": "path string, landed_at timestamp_ntz, content binary",
    "manifest_lines": (
        "url string, path string, sha256 string, bytes bigint, fetched_at timestamp_ntz, "
        "last_modified string"
    ),
    "mirror_files": "path string, sha256 string, bytes bigint, committed_at timestamp_ntz",
    "catalog_replies": "dataset string, fetched_at timestamp_ntz, body string",
    "downloads": (
        "url string, fetched_at timestamp_ntz, last_modified string, content_type string, "
        "content binary"
    ),
    "region_codes": "sezione_regionale string, region_code string",
    "lot_projects": "link_id bigint, cig string, cup string",
    "projects": "cup string, title string",
    "project_funds": "grant_id bigint, cup string, fund string, amount string",
    "award_values": "report_id bigint, cig string, reported_at timestamp_ntz, amount string",
}
