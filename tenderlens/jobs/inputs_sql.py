"""DuckDB SQL for the shared data layers and rules, written for readability over performance."""

from string import ascii_uppercase

from tenderlens.functions.tax_codes import ODD_POSITION_LETTERS
from tenderlens.operators.reshape import HEADLINE_COLUMNS
from tenderlens.schema import LOT_COLUMNS, LOT_FIELDS, WINNER_COLUMNS, lot_type

NUMBER_PATTERN = r"'-?[0-9]{1,15}(\.[0-9]+)?'"
IS_DELTA = "regexp_matches(src, '^[0-9]')"
IS_DIRECT = "coalesce(tipo_scelta_contraente = 'AFFIDAMENTO DIRETTO', false)"


def strip_whitespace(value: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"trim({value}, ' ' || chr(9) || chr(10) || chr(13))"


def cleaned(value: str) -> str:
    """Return SQL that trims and uppercases a string, converting an empty result to null."""
    return f"nullif(upper({strip_whitespace(value)}), '')"


def parse_iso_date(value: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {value} >= '0001' THEN try_cast({value} AS DATE) END"
    )


def amount(value: str) -> str:
    """Return SQL that parses a euro amount as a decimal, yielding null if it is invalid."""
    text = strip_whitespace(value)
    return f"if(regexp_full_match({text}, {NUMBER_PATTERN}), try_cast({text} AS DECIMAL(18,2)), NULL)"


def cast_lot_column(name: str) -> str:
    """Return SQL that cleans a lot column and casts it to its schema type."""
    text = cleaned(name)
    if name == "cod_cpv":
        return f"nullif(nullif(regexp_extract({text}, '^[0-9]{{8}}'), ''), '99999999')"
    if name.startswith("cod_"):
        return rf"if(regexp_full_match({text}, '[0-9]+\.0'), left({text}, -2), {text})"
    return {
        "string": text,
        "date": parse_iso_date(text),
        "int": rf"if({text} SIMILAR TO '[0-9]{{1,9}}(\.0)?', try_cast({text} AS INT), NULL)",
        "decimal(18,2)": amount(name),
    }[lot_type(name)]


def is_valid_vat(code: str) -> str:
    """Return a SQL predicate matching 11-digit codes that pass the Luhn check."""
    lookups = ("0516273849", "0123456789")
    terms = [
        f"instr('{lookups[pos % 2]}', substr({code}, {pos}, 1)) - 1"
        for pos in range(1, 12)
    ]
    return (
        f"(regexp_full_match({code}, '[0-9]{{11}}') AND ({' + '.join(terms)}) % 10 = 0)"
    )


def is_valid_personal_code(code: str) -> str:
    """Return a SQL predicate matching 16-character alphanumeric codes with a valid check letter."""
    letters = f"translate({code}, '0123456789', 'ABCDEFGHIJ')"
    by_parity = (
        letters,
        f"translate({letters}, '{ascii_uppercase}', '{ODD_POSITION_LETTERS}')",
    )
    terms = [
        f"ascii(substr({by_parity[pos % 2]}, {pos}, 1)) - 65" for pos in range(1, 16)
    ]
    return (
        f"(regexp_full_match({code}, '[A-Z0-9]{{16}}') "
        f"AND ({' + '.join(terms)}) % 26 = ascii(substr({code}, 16, 1)) - 65)"
    )


def repair(code: str) -> str:
    """Return SQL for the repair type that makes a cleaned code valid, or 'none'."""
    padded = f"lpad({code}, 11, '0')"
    return (
        f"CASE WHEN regexp_full_match({code}, '[0-9]{{1,10}}') AND {is_valid_vat(padded)} THEN 'padded' "
        f"WHEN {code} LIKE 'IT%' AND {is_valid_vat(f'substr({code}, 3)')} THEN 'prefix_stripped' "
        "ELSE 'none' END"
    )


def repair_code(code: str) -> str:
    """Return SQL that zero-pads a cleaned code or strips its IT prefix if that makes it valid."""
    return (
        f"CASE {repair(code)} WHEN 'padded' THEN lpad({code}, 11, '0') "
        f"WHEN 'prefix_stripped' THEN substr({code}, 3) ELSE {code} END"
    )


def percent(part: str, whole: str) -> str:
    """Return SQL for 100 * part / whole, rounded half up to one decimal place."""
    return f"((2000 * ({part})::HUGEINT + ({whole})) // nullif(2 * ({whole}), 0))::DOUBLE / 10"


def total(amount: str) -> str:
    """Return a SQL aggregate that sums amounts, defaulting to 0 if there are none."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(28,2)"


def latest(value: str) -> str:
    """Return a SQL aggregate for the latest non-null value by file rank, taking the max on ties."""
    return f"first({value} ORDER BY file_rank DESC, {value} DESC) FILTER ({value} IS NOT NULL)"


def cells(table: str, columns: tuple[str, ...], keep: str = "src") -> str:
    """Return a subquery that unpivots the given columns into `column_name` and `cell`."""
    selects = [
        f"SELECT {keep}, '{c}' AS column_name, {c} AS cell FROM {table}"
        for c in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def select_summary_columns(table: str, extra_columns: str) -> str:
    """Return a query that selects ten lot columns and concatenates the rest as `other_fields`."""
    other_fields = [
        f"coalesce({c}::VARCHAR, '')" for c in LOT_COLUMNS if c not in HEADLINE_COLUMNS
    ]
    return (
        f"SELECT {', '.join(HEADLINE_COLUMNS)}, "
        f"concat_ws('|', {', '.join(other_fields)}) AS other_fields, {extra_columns} FROM {table}"
    )


def merge_versions(versions: str) -> str:
    """Return a query that merges a table of lot versions into one contract per lot."""
    fields = ", ".join(f"{latest(name)} AS {name}" for name in LOT_FIELDS)
    return f"SELECT cig, {fields}, arg_max(src, file_rank) AS last_src FROM {versions} GROUP BY cig"


_AUTHORITY_COLUMN = "cf_amministrazione_appaltante"
AUTHORITY_ID = f"if({is_valid_vat(_AUTHORITY_COLUMN)} OR {_AUTHORITY_COLUMN} LIKE 'CFAVCP-%', {_AUTHORITY_COLUMN}, NULL)"
_FILE_RANK = f"dense_rank() OVER (ORDER BY {IS_DELTA}, src) AS file_rank"

LAYER_CTES = f"""
WITH RECURSIVE bronze AS (
    SELECT {", ".join(f"{cast_lot_column(name)} AS {name}" for name in LOT_COLUMNS)}, src, {_FILE_RANK}
    FROM lots
), lot_versions AS (
    SELECT * FROM bronze WHERE flag_prevalente = '1' AND regexp_full_match(cig, '[A-Z0-9]{{10}}')
), contracts AS (
    SELECT *, {AUTHORITY_ID} AS authority_id, anno_pubblicazione AS pub_year,
        tipo_scelta_contraente AS procedure_type, {IS_DIRECT} AS is_direct,
        coalesce({IS_DIRECT} AND importo_lotto > 100000000, false) AS large_direct_award,
        coalesce(importo_lotto > importo_complessivo_gara, false) AS lot_above_tender,
        large_direct_award OR lot_above_tender AS flagged
    FROM ({merge_versions("lot_versions")})
), clean_winners AS (
    SELECT *, {repair_code("codice_fiscale")} AS code
    FROM (
        SELECT {", ".join(f"{cleaned(name)} AS {name}" for name in WINNER_COLUMNS)}, src,
            {_FILE_RANK}
        FROM winners
    )
), real_winners AS (
    SELECT * FROM clean_winners
    WHERE regexp_full_match(cig, '[A-Z0-9]{{10}}')
        AND coalesce(ruolo, '') NOT IN ('IMPRESA AUSILIARIA', 'SUBAPPALTATORE QUALIFICANTE')
), recipients AS (
    SELECT cig, code,
        CASE WHEN {is_valid_vat("code")} THEN 'company'
            WHEN regexp_full_match(code, '[A-Z0-9]{{16}}') THEN 'person'
            ELSE 'unvalidated' END AS recipient_kind,
        count(*) FILTER (ruolo = 'MANDATARIA') > 0 AS is_lead,
        count(*) FILTER (ruolo = 'MANDANTE') > 0 AS is_member,
        {latest("denominazione")} AS name, arg_max(src, file_rank) AS last_src
    FROM real_winners GROUP BY cig, code
), awards AS (
    SELECT contracts.*, recipient_kind, if(recipient_kind = 'company', code, NULL) AS company_id,
        count(*) OVER lot AS n_recipients,
        bool_or(is_member) OVER lot AND NOT bool_or(is_lead) OVER lot AS no_lead
    FROM recipients JOIN contracts USING (cig) WINDOW lot AS (PARTITION BY cig)
), entities AS (
    SELECT entity_type, entity_id, {latest("spelling")} AS name,
        count(DISTINCT spelling) AS n_names, arg_max(src, file_rank) AS last_src
    FROM (
        SELECT 'authority' AS entity_type, {AUTHORITY_ID} AS entity_id,
            denominazione_amministrazione_appaltante AS spelling, src, file_rank
        FROM bronze
        UNION ALL
        SELECT 'company', code, denominazione, src, file_rank
        FROM clean_winners WHERE {is_valid_vat("code")}
    )
    WHERE entity_id IS NOT NULL GROUP BY entity_type, entity_id
)
"""
