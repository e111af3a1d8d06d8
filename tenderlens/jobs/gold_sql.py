"""DuckDB SQL equivalents of the jobs in `gold`."""

from tenderlens.jobs.inputs_sql import IS_DELTA, LAYER_CTES, merge_versions, total
from tenderlens.jobs.lot_profile_sql import FORMAT_CHECKS, MAIN_ROW_AUDIT
from tenderlens.jobs.winner_profile_sql import JOIN_COVERAGE
from tenderlens.schema import LOT_FIELDS

_MEASURES = f"""pub_year, procedure_type, count(*) AS lots, {total("importo_lotto")} AS euros,
    count(*) FILTER (flagged) AS flagged_lots,
    {total("if(flagged, NULL, importo_lotto)")} AS euros_unflagged"""

MUNICIPALITY_TOTALS = f"""{LAYER_CTES}
SELECT if(luogo_istat SIMILAR TO '[0-9]{{6}}', luogo_istat, NULL) AS luogo_istat, {_MEASURES}
FROM contracts GROUP BY 1, 2, 3
"""

AUTHORITY_TOTALS = f"""{LAYER_CTES}
SELECT authority_id, {_MEASURES} FROM contracts WHERE authority_id IS NOT NULL GROUP BY 1, 2, 3
"""

COMPANY_TOTALS = f"""{LAYER_CTES}
SELECT company_id, {_MEASURES} FROM awards WHERE company_id IS NOT NULL GROUP BY 1, 2, 3
"""


def _redact_personal_codes(text: str) -> str:
    return f"""array_to_string([
        if(run SIMILAR TO '[A-Z0-9]{{16}}' AND regexp_matches(run, '[0-9]'), '(hidden)', run)
        FOR run IN regexp_extract_all({text}, '[A-Z0-9]+|[^A-Z0-9]+')
    ], '')"""


REGIONAL_CONTRACTS = f"""{LAYER_CTES}
SELECT cig, coalesce(region_code, 'NONE') AS region, authority_id,
    {_redact_personal_codes("denominazione_amministrazione_appaltante")} AS authority_name,
    luogo_istat, data_pubblicazione, {_redact_personal_codes("oggetto_lotto")} AS title, cod_cpv AS cpv8,
    procedure_type, importo_lotto, esito, flagged, last_src
FROM contracts LEFT JOIN region_codes USING (sezione_regionale)
"""

SEARCH_INDEX = f"""{LAYER_CTES}
SELECT if(regexp_matches(name, '^[A-Z]'), left(name, 1), 'OTHER') AS prefix, name, entity_type,
    entity_id
FROM (SELECT * REPLACE ({_redact_personal_codes("name")} AS name) FROM entities WHERE name IS NOT NULL)
"""


def _unpivot_check_counts(counts: str) -> str:
    return f"""
SELECT check_name, src AS scope, n
FROM (UNPIVOT ({counts}) ON COLUMNS(* EXCLUDE (src)) INTO NAME check_name VALUE n)"""


_FLAG_COUNTS = """
SELECT 'all' AS src, count(*) FILTER (large_direct_award) AS large_direct_award,
    count(*) FILTER (lot_above_tender) AS lot_above_tender, count(*) AS contracts
FROM contracts
"""
QUALITY_REPORT = f"""{LAYER_CTES}
{_unpivot_check_counts(FORMAT_CHECKS)}
UNION ALL {_unpivot_check_counts(f"SELECT src, no_main, many_main FROM ({MAIN_ROW_AUDIT})")}
UNION ALL {_unpivot_check_counts(f"SELECT * EXCLUDE (pct_found) FROM ({JOIN_COVERAGE})")}
UNION ALL {_unpivot_check_counts(_FLAG_COUNTS)}
"""

_DIFFERING = [
    f"if(n.{name} IS DISTINCT FROM o.{name}, '{name}', NULL)" for name in LOT_FIELDS
]
RELEASE_CHANGELOG = f"""{LAYER_CTES},
released AS ({merge_versions(f"lot_versions WHERE NOT ({IS_DELTA} AND src >= '20260901')")})
SELECT cig,
    CASE WHEN o.cig IS NULL THEN 'added' WHEN n.cig IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', concat_ws(',', {", ".join(_DIFFERING)}), NULL) AS changed_columns,
    o.importo_lotto AS old_amount, n.importo_lotto AS new_amount
FROM contracts n FULL JOIN released o USING (cig)
WHERE changed_columns IS DISTINCT FROM ''
"""
