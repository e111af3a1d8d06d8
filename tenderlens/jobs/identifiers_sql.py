"""DuckDB SQL equivalents of the jobs in `identifiers`."""

from tenderlens.jobs.inputs_sql import (
    LAYER_CTES,
    cells,
    cleaned,
    is_valid_personal_code,
    is_valid_vat,
    repair,
    repair_code,
    strip_whitespace,
    total,
)
from tenderlens.schema import AUTHORITY_CODE_COLUMNS, LOT_COLUMNS, WINNER_COLUMNS

AUTHORITY_CELLS = cells("lots", AUTHORITY_CODE_COLUMNS, "src, cig")
_CODE_CELLS = f"""(
    FROM {AUTHORITY_CELLS} UNION ALL FROM {cells("winners", ("codice_fiscale",), "src, cig")}
)"""

WINNER_KIND = f"""CASE
    WHEN codice_fiscale IS NULL THEN NULL
    WHEN {is_valid_vat("codice_fiscale")} THEN '11 digits, valid check'
    WHEN regexp_full_match(codice_fiscale, '[0-9]{{11}}') THEN '11 digits, bad check'
    WHEN regexp_full_match(codice_fiscale, '[0-9]{{1,10}}') THEN if(
        {is_valid_vat("lpad(codice_fiscale, 11, '0')")},
        'under 11 digits, valid once zero-padded', 'under 11 digits, invalid')
    WHEN codice_fiscale LIKE 'IT%' AND {is_valid_vat("substr(codice_fiscale, 3)")}
        THEN 'IT + valid partita IVA'
    WHEN {is_valid_personal_code("codice_fiscale")} THEN '16 chars, personal, valid check'
    WHEN regexp_full_match(codice_fiscale, '[A-Z0-9]{{16}}')
        AND regexp_matches(codice_fiscale, '[A-Z]') THEN '16 chars, personal shape, bad check'
    ELSE 'other (foreign or malformed)' END"""

AUTHORITY_KIND = f"""CASE
    WHEN {is_valid_vat("cell")} THEN '11 digits, valid check'
    WHEN regexp_full_match(cell, '[0-9]{{11}}') THEN '11 digits, bad check'
    WHEN regexp_full_match(cell, '[0-9]{{1,10}}') THEN 'under 11 digits'
    WHEN regexp_full_match(cell, '[A-Z]{{6}}[0-9]{{2}}[A-Z][0-9]{{2}}[A-Z][0-9]{{3}}[A-Z]')
        THEN '16 chars, personal pattern'
    ELSE 'other' END"""

IS_POSSIBLE_PERSONAL_CODE = f"coalesce(regexp_full_match({strip_whitespace('cell')}, '[A-Za-z0-9]{{16}}'), false)"

VALIDATE_TAX_CODES = f"""
SELECT cell AS code, count(*) AS uses, {is_valid_vat("cell")} AS vat_valid,
    {is_valid_personal_code("cell")} AS personal_valid
FROM {_CODE_CELLS} WHERE cell IS NOT NULL GROUP BY cell
"""

CLASSIFY_WINNER_CODES = (
    f"SELECT src, cig, codice_fiscale, {WINNER_KIND} AS kind FROM winners"
)

CLASSIFY_AUTHORITY_CODES = f"""
SELECT DISTINCT cell AS code, {AUTHORITY_KIND} AS kind FROM {AUTHORITY_CELLS} WHERE cell IS NOT NULL
"""

NORMALIZE_COMPANY_CODES = f"""
SELECT raw_code, code, repair, coalesce({is_valid_vat("code")}, false) AS validated, count(*) AS n_rows
FROM (
    SELECT raw_code, {repair_code("clean_code")} AS code, {repair("clean_code")} AS repair
    FROM (SELECT codice_fiscale AS raw_code, {cleaned("codice_fiscale")} AS clean_code FROM winners)
)
WHERE raw_code IS NOT NULL GROUP BY raw_code, code, repair
"""

AUTHORITY_KEYS = f"""{LAYER_CTES}
SELECT cig, authority_id,
    CASE WHEN cf_amministrazione_appaltante IS NULL THEN 'missing'
        WHEN authority_id LIKE 'CFAVCP-%' THEN 'placeholder'
        WHEN authority_id IS NOT NULL THEN 'vat'
        WHEN regexp_full_match(cf_amministrazione_appaltante, '[A-Z0-9]{{16}}') THEN 'person'
        ELSE 'invalid' END AS key_kind,
    codice_ausa
FROM contracts
"""

REDACT_PERSONS = f"""
SELECT column_name, src, cig, if({IS_POSSIBLE_PERSONAL_CODE}, NULL, cell) AS code,
    {IS_POSSIBLE_PERSONAL_CODE} AS is_person
FROM {_CODE_CELLS}
"""

PERSONAL_CODE_LEAK_SCAN = f"""
WITH every_column AS (
    SELECT 'lots' AS table_name, unnest({list(LOT_COLUMNS)}) AS column_name
    UNION ALL SELECT 'winners', unnest({list(WINNER_COLUMNS)})
), numbered AS (
    SELECT *, row_number() OVER () AS cell_id
    FROM (
        FROM {cells("lots", LOT_COLUMNS, "'lots' AS table_name")}
        UNION ALL FROM {cells("winners", WINNER_COLUMNS, "'winners' AS table_name")}
    )
    WHERE length(cell) >= 16
), hits AS (
    FROM (SELECT *, upper(unnest(regexp_extract_all(cell, '[A-Za-z0-9]+'))) AS word FROM numbered)
    WHERE {is_valid_personal_code("word")}
)
SELECT table_name, column_name, count(DISTINCT cell_id) AS cells_with_code,
    count(DISTINCT cell_id) FILTER (length({strip_whitespace("cell")}) > 16) AS embedded_cells,
    count(DISTINCT word) AS distinct_codes
FROM every_column LEFT JOIN hits USING (table_name, column_name) GROUP BY table_name, column_name
"""

SOLE_TRADER_EXPOSURE = f"""{LAYER_CTES}, labelled AS (
    SELECT code AS company_id, count(*) FILTER (tipo_soggetto = 'DITTA INDIVIDUALE') AS labels,
        count(*) AS winner_rows
    FROM clean_winners WHERE {is_valid_vat("code")} GROUP BY code HAVING labels > 0
)
SELECT company_id, labels AS sole_trader_rows, winner_rows, name IS NOT NULL AS in_search_index,
    count(cig) AS lots, {total("importo_lotto")} AS euros
FROM labelled LEFT JOIN awards USING (company_id)
    JOIN entities ON entity_type = 'company' AND entity_id = company_id
GROUP BY 1, 2, 3, 4
"""
