"""DuckDB reference queries for the jobs in `winner_profile`."""

from string import ascii_letters, digits

from tenderlens.jobs.identifiers_sql import WINNER_KIND
from tenderlens.jobs.inputs_sql import IS_DELTA, cells, percent

WINNERS_OVERVIEW = """
SELECT src, count(*) AS n_rows, count(DISTINCT cig) AS cigs,
    count(DISTINCT id_aggiudicazione) AS awards, count(DISTINCT codice_fiscale) AS distinct_codes,
    count(*) - count(codice_fiscale) AS null_code, count(*) - count(ruolo) AS null_role
FROM winners GROUP BY src
"""

WINNERS_PER_LOT = """
WITH per_lot AS (
    SELECT src, ['1', '2', '3', '4', '5+'][least(count(*), 5)] AS rows_per_cig
    FROM winners GROUP BY src, cig
)
SELECT src, rows_per_cig, count(*) AS cigs FROM per_lot GROUP BY src, rows_per_cig
"""

WINNER_LABEL_COUNTS = f"""
SELECT src, column_name, coalesce(cell, '(null)') AS category, count(*) AS n_rows
FROM {cells("winners", ("ruolo", "tipo_soggetto"))} GROUP BY src, column_name, category
"""

CODE_KIND_SHARES = f"""
SELECT *, {percent("distinct_codes", "sum(distinct_codes) OVER (PARTITION BY src)")} AS pct
FROM (
    SELECT src, {WINNER_KIND} AS kind, count(DISTINCT codice_fiscale) AS distinct_codes
    FROM winners WHERE codice_fiscale IS NOT NULL GROUP BY src, kind
)
"""

PERSON_ENTITY_TYPES = """
SELECT src, tipo_soggetto, count(*) AS n_rows
FROM winners
WHERE codice_fiscale SIMILAR TO '[A-Z0-9]{16}' AND regexp_matches(codice_fiscale, '[A-Z]')
GROUP BY src, tipo_soggetto
QUALIFY row_number() OVER (PARTITION BY src ORDER BY n_rows DESC, tipo_soggetto NULLS LAST) <= 8
"""

TOP_CODE_SHAPES = f"""
SELECT src, translate(codice_fiscale, '{ascii_letters}{digits}', '{"A" * 52}{"9" * 10}') AS shape,
    count(DISTINCT codice_fiscale) AS distinct_codes
FROM winners WHERE {WINNER_KIND} IN ('other (foreign or malformed)', 'under 11 digits, invalid')
GROUP BY src, shape
QUALIFY row_number() OVER (PARTITION BY src ORDER BY distinct_codes DESC, shape) <= 12
"""

NAMES_PER_CODE = """
WITH per_code AS (
    SELECT src, ['0', '1', '2', '3+'][least(count(DISTINCT denominazione), 3) + 1] AS n_names
    FROM winners WHERE codice_fiscale IS NOT NULL GROUP BY src, codice_fiscale
)
SELECT src, n_names, count(*) AS codes FROM per_code GROUP BY src, n_names
"""

JOINT_VENTURE_LEADS = """
WITH per_lot AS (
    SELECT src, bool_or(ruolo = 'MANDANTE') AS is_venture,
        count(*) FILTER (ruolo = 'MANDATARIA') AS lead_rows
    FROM winners GROUP BY src, cig
)
SELECT src, count(*) FILTER (is_venture) AS cigs,
    count(*) FILTER (is_venture AND lead_rows = 1) AS one_lead,
    count(*) FILTER (is_venture AND lead_rows = 0) AS no_lead,
    count(*) FILTER (is_venture AND lead_rows > 1) AS many_leads
FROM per_lot GROUP BY src
"""

_ISSUE = f"if({IS_DELTA}, left(src, 8), 'snapshot') AS issue"
JOIN_COVERAGE = f"""
SELECT won.src, count(*) AS winner_cigs, count(lot.src) AS found_in_cig_file,
    {percent("count(lot.src)", "count(*)")} AS pct_found,
    count(lot.src) - count(lot.esito) AS found_but_no_outcome
FROM (SELECT DISTINCT src, cig, {_ISSUE} FROM winners) won
LEFT JOIN (SELECT *, {_ISSUE} FROM lots WHERE flag_prevalente = '1') lot USING (issue, cig)
GROUP BY won.src
"""
