"""DuckDB SQL equivalents of the jobs in `lot_profile`."""

from tenderlens.jobs.identifiers_sql import (
    AUTHORITY_CELLS,
    AUTHORITY_KIND,
    IS_POSSIBLE_PERSONAL_CODE,
)
from tenderlens.jobs.inputs_sql import (
    IS_DELTA,
    NUMBER_PATTERN,
    cells,
    parse_iso_date,
    percent,
    strip_whitespace,
)
from tenderlens.operators.lot_profile import AMOUNT_COLUMNS, CATEGORY_COLUMNS
from tenderlens.schema import AUTHORITY_CODE_COLUMNS, LOT_COLUMNS

_MAIN_ROWS = "WITH main_rows AS (FROM lots WHERE flag_prevalente = '1')"

FILE_SUMMARY = """
SELECT src, count(*) AS n_rows, count(DISTINCT cig) AS cigs,
    count(nullif(flag_prevalente, '1')) AS secondary_cpv_rows,
    min(data_pubblicazione) AS first_published, max(data_pubblicazione) AS last_published
FROM lots GROUP BY src
"""

FORMAT_CHECKS = f"""
SELECT src,
    count(*) FILTER (cig NOT SIMILAR TO '[A-Z0-9]{{10}}') AS bad_cig,
    count(*) FILTER (cod_cpv NOT SIMILAR TO '[0-9]{{8}}-[0-9]') AS bad_cpv,
    count(*) FILTER (luogo_istat NOT SIMILAR TO '[0-9]{{6}}') AS bad_istat,
    count(*) - count(luogo_istat) AS null_istat,
    count(*) - count({parse_iso_date("data_pubblicazione")}) AS bad_date,
    count(*) FILTER (contains(concat(cig, oggetto_lotto, tipo_appalto_riservato), '�'))
        AS replacement_chars
FROM lots GROUP BY src
"""

NULL_RATES = f"""{_MAIN_ROWS}
SELECT src, column_name, {percent("count(*) - count(cell)", "count(*)")} AS null_pct
FROM {cells("main_rows", LOT_COLUMNS)} GROUP BY src, column_name
"""

CATEGORY_SHARES = f"""{_MAIN_ROWS}
SELECT column_name, coalesce(cell, '(null)') AS category, count(*) AS n_rows,
    {percent("count(*)", "SELECT count(*) FROM main_rows")} AS pct
FROM {cells("main_rows", CATEGORY_COLUMNS)} GROUP BY column_name, category
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) <= 15
"""


def _percentile(p: int) -> str:
    pos = f"((len(sorted) - 1) * {p})"
    low = f"sorted[{pos} // 100 + 1]"
    high = f"sorted[({pos} + 99) // 100 + 1]"
    return f"round({low} + ({high} - {low}) * ({pos} % 100)::DECIMAL(2,0) * 0.01)::DOUBLE AS p{p}"


def _amount_profile(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, n_null, unparseable, zero, negative,
    {_percentile(50)}, {_percentile(90)}, {_percentile(99)},
    round(sorted[-1])::DOUBLE AS max_amount, ge_1_billion
FROM (
    SELECT count(*) - count(cell) AS n_null, count(cell) - count(amount) AS unparseable,
        count(*) FILTER (sign(amount) = 0) AS zero, count(*) FILTER (sign(amount) < 0) AS negative,
        count(*) FILTER (amount >= 1000000000) AS ge_1_billion,
        list(amount ORDER BY amount) FILTER (amount IS NOT NULL) AS sorted
    FROM (
        SELECT {strip_whitespace(column)} AS cell,
            if(cell SIMILAR TO {NUMBER_PATTERN}, try_cast(cell AS DECIMAL(30,15)), NULL) AS amount
        FROM lots WHERE flag_prevalente = '1'
    )
)"""


AMOUNT_PROFILE = " UNION ALL ".join(map(_amount_profile, AMOUNT_COLUMNS))

AUTHORITY_CODE_PROFILE = f"""
SELECT column_name, {AUTHORITY_KIND} AS kind, count(DISTINCT cell) AS distinct_codes,
    arg_min(if({IS_POSSIBLE_PERSONAL_CODE}, '(hidden)', cell), cell) AS example
FROM {AUTHORITY_CELLS} WHERE cell IS NOT NULL GROUP BY column_name, kind
"""

MAIN_ROW_AUDIT = f"""
SELECT src, count(*) AS cigs, count(*) FILTER (mains = 1) AS one_main,
    count(*) FILTER (mains = 0) AS no_main, count(*) FILTER (mains > 1) AS many_main,
    {percent("sum(n_rows - 1)", "count(*)")} AS extra_rows_pct
FROM (
    SELECT src, count(*) AS n_rows, count(*) FILTER (flag_prevalente = '1') AS mains
    FROM lots WHERE cig IS NOT NULL GROUP BY src, cig
)
GROUP BY src
"""

CPV_ANOMALIES = """
SELECT src,
    CASE WHEN cod_cpv LIKE '99999999%' THEN 'unavailable'
        WHEN cod_cpv SIMILAR TO '[0-9]{8}-[0-9]' THEN 'full'
        WHEN cod_cpv SIMILAR TO '[0-9]{8}' THEN 'no check digit' ELSE 'other' END AS cpv_form,
    count(*) AS n_rows, count(*) - count(descrizione_cpv) AS no_description
FROM lots GROUP BY src, cpv_form
"""

PLACEHOLDER_AUTHORITIES = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, count(DISTINCT {column}) AS distinct_codes, "
    f"count(*) AS n_rows FROM lots WHERE {column} LIKE 'CFAVCP-%'"
    for column in AUTHORITY_CODE_COLUMNS
)

DELTA_PUBLICATION_PERIODS = f"""{_MAIN_ROWS}
SELECT src, anno_pubblicazione AS pub_year, mese_pubblicazione AS pub_month, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY src, pub_year))::BIGINT AS year_rows
FROM main_rows WHERE {IS_DELTA} GROUP BY src, pub_year, pub_month
"""

DELTA_OVERLAP = f"""
WITH deltas AS (
    SELECT src, list_distinct(list(cig)) AS cigs FROM lots WHERE {IS_DELTA} GROUP BY src
)
SELECT a.src AS earlier_src, b.src AS later_src, len(a.cigs) AS earlier_cigs,
    len(b.cigs) AS later_cigs, len(list_intersect(a.cigs, b.cigs)) AS shared_cigs,
    {percent("shared_cigs", "later_cigs")} AS pct_of_later
FROM deltas a JOIN deltas b ON a.src < b.src
"""

_PAIRED_CELLS = f"""{_MAIN_ROWS}, paired_cells AS (
    SELECT unnest({list(LOT_COLUMNS)}) AS column_name,
        unnest([{", ".join(f"earlier.{name}" for name in LOT_COLUMNS)}]) AS was,
        unnest([{", ".join(f"newest.{name}" for name in LOT_COLUMNS)}]) AS now
    FROM main_rows newest
    JOIN main_rows earlier ON newest.cig = earlier.cig AND newest.src <> earlier.src
    WHERE newest.src = (SELECT max(src) FROM lots WHERE {IS_DELTA})
)"""

FIELD_DIFF_COUNTS = f"""{_PAIRED_CELLS}
SELECT column_name, count(*) FILTER (was IS DISTINCT FROM now) AS n_different,
    count(*) AS cigs_in_both
FROM paired_cells GROUP BY column_name HAVING n_different > 0
"""

FIELD_CHANGE_KINDS = f"""{_PAIRED_CELLS}
SELECT column_name,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
        WHEN upper(was) = upper(now) THEN 'case only'
        WHEN was SIMILAR TO {NUMBER_PATTERN} AND now SIMILAR TO {NUMBER_PATTERN}
            AND try_cast(was AS DECIMAL(38,22)) = try_cast(now AS DECIMAL(38,22))
            THEN 'number format only'
        ELSE 'changed' END AS change_type,
    count(*) AS n_pairs
FROM paired_cells WHERE was IS DISTINCT FROM now GROUP BY column_name, change_type
"""

OUTCOME_TRANSITIONS = f"""{_PAIRED_CELLS}
SELECT was AS old_outcome, now AS new_outcome, count(*) AS n_pairs
FROM paired_cells WHERE column_name = 'esito' GROUP BY was, now
ORDER BY n_pairs DESC, was NULLS LAST, now NULLS LAST LIMIT 8
"""
