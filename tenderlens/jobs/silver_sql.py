"""DuckDB reference queries for the jobs in `silver`."""

from tenderlens.jobs.inputs_sql import (
    IS_DELTA,
    LAYER_CTES,
    select_summary_columns,
    merge_versions,
)
from tenderlens.jobs.silver import PROVENANCE_FIELDS
from tenderlens.schema import LOT_FIELDS

BRONZE_LOTS = LAYER_CTES + select_summary_columns("bronze", "src")

SILVER_CONTRACTS = LAYER_CTES + select_summary_columns("contracts", "last_src")

_FIELD_UPDATED_FLAGS = [
    f"(n.{f} IS NOT NULL AND n.{f} IS DISTINCT FROM o.{f})::INT" for f in LOT_FIELDS
]
_FIELD_RETAINED_FLAGS = [
    f"(n.{f} IS NULL AND o.{f} IS NOT NULL)::INT" for f in LOT_FIELDS
]
UPSERT_LATEST_DELTA = f"""{LAYER_CTES},
newest AS (SELECT max(src) AS src FROM lots WHERE {IS_DELTA}),
incoming AS ({merge_versions("lot_versions WHERE src = (FROM newest)")}),
earlier AS ({merge_versions("lot_versions WHERE src <> (FROM newest)")}),
compared AS (
    SELECT n.cig, o.cig IS NULL AS is_new,
        {" + ".join(_FIELD_UPDATED_FLAGS)} AS fields_set, {" + ".join(_FIELD_RETAINED_FLAGS)} AS fields_kept
    FROM incoming n LEFT JOIN earlier o ON n.cig = o.cig
)
SELECT cig,
    CASE WHEN is_new THEN 'inserted' WHEN fields_set > 0 THEN 'updated' ELSE 'unchanged' END
        AS action,
    fields_set, fields_kept, importo_lotto, esito
FROM compared JOIN contracts USING (cig)
"""

_PROVENANCE_EXPRS = [
    f"arg_max(src, file_rank) FILTER ({f} NOTNULL) AS {f}_src"
    for f in PROVENANCE_FIELDS
]
MERGE_PROVENANCE = f"""{LAYER_CTES}
SELECT cig, arg_min(src, file_rank) AS first_src, arg_max(src, file_rank) AS last_src,
    count(DISTINCT src) AS n_files, {", ".join(_PROVENANCE_EXPRS)}
FROM lot_versions GROUP BY cig
"""

_FILE_VALUE_QUERIES = [
    f"SELECT cig, src, file_rank, '{f}' AS column_name, max({f})::VARCHAR AS new_value "
    f"FROM lot_versions WHERE {f} IS NOT NULL GROUP BY cig, src, file_rank"
    for f in PROVENANCE_FIELDS
]
CONTRACT_HISTORY = f"""{LAYER_CTES}
SELECT cig, src, column_name,
    lag(new_value) OVER (PARTITION BY cig, column_name ORDER BY file_rank) AS old_value, new_value
FROM ({" UNION ALL ".join(_FILE_VALUE_QUERIES)}) QUALIFY old_value <> new_value
"""

_LAST_NON_NULL_RANKS = [f"max(file_rank) FILTER ({f} IS NOT NULL)" for f in LOT_FIELDS]
VALUES_SAVED_BY_MERGE = f"""{LAYER_CTES}
SELECT column_name, count(known_until) AS filled, count(*) FILTER (known_until < last_rank) AS saved
FROM (
    SELECT unnest({list(LOT_FIELDS)}) AS column_name, max(file_rank) AS last_rank,
        unnest([{", ".join(_LAST_NON_NULL_RANKS)}]) AS known_until
    FROM lot_versions GROUP BY cig
    UNION ALL SELECT unnest({list(LOT_FIELDS)}), NULL, NULL
)
GROUP BY column_name
"""

CPV_BRIDGE = f"""{LAYER_CTES}
SELECT DISTINCT cig, b.cod_cpv AS cpv8, b.cod_cpv IS NOT DISTINCT FROM c.cod_cpv AS is_main
FROM bronze b LEFT JOIN contracts c USING (cig)
WHERE regexp_full_match(cig, '[A-Z0-9]{{10}}') AND b.cod_cpv IS NOT NULL
"""

SILVER_WINNERS = LAYER_CTES + "SELECT * FROM recipients"

CURRENT_ENTITIES = LAYER_CTES + "SELECT * FROM entities"

LINK_AWARDS = f"""{LAYER_CTES}
SELECT cig, recipient_kind, company_id, n_recipients, no_lead, authority_id, pub_year,
    procedure_type, importo_lotto
FROM awards
"""
