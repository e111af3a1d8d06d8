"""DuckDB reference queries for the jobs in `explorer`."""

from tenderlens.jobs.gold_sql import REGIONAL_CONTRACTS
from tenderlens.jobs.inputs_sql import LAYER_CTES, cells, total, cast_lot_column
from tenderlens.schema import LOT_COLUMNS

EXPLORER_EXPORT = f"""
SELECT src, count(*) FILTER (column_name = 'cig') AS n_rows, count(cell) AS filled_cells,
    coalesce(sum(length(cell)), 0)::BIGINT AS n_chars
FROM {cells("lots", LOT_COLUMNS)} GROUP BY src
"""

PARQUET_ROW_COUNT = "SELECT count(*) AS n_rows FROM lots"

TOP_PROCEDURES = """
SELECT tipo_scelta_contraente, count(*) AS lots FROM lots GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""

TOP_AUTHORITIES_IN_REGION = f"""
SELECT denominazione_amministrazione_appaltante AS authority,
    round(sum({cast_lot_column("importo_lotto")}))::DOUBLE AS euros, count(*) AS lots
FROM lots WHERE sezione_regionale = 'SEZIONE REGIONALE VENETO' GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

TOWN_TOP_RECIPIENTS = f"""{LAYER_CTES}, won AS (
    SELECT luogo_istat, company_id, count(*) AS lots, {total("importo_lotto")} AS euros
    FROM awards WHERE company_id IS NOT NULL AND luogo_istat SIMILAR TO '[0-9]{{6}}' GROUP BY 1, 2
)
SELECT luogo_istat,
    (row_number() OVER (PARTITION BY luogo_istat ORDER BY euros DESC, company_id))::INT AS place,
    company_id, name, lots, euros
FROM won LEFT JOIN entities ON entity_type = 'company' AND entity_id = company_id
QUALIFY place <= 10
"""

AUTHORITY_TOP_CATEGORIES = f"""{LAYER_CTES}, bought AS (
    SELECT authority_id, cod_cpv AS cpv8, count(*) AS lots, {total("importo_lotto")} AS euros
    FROM contracts WHERE authority_id IS NOT NULL AND cod_cpv IS NOT NULL GROUP BY 1, 2
), described AS (
    SELECT cod_cpv AS cpv8, descrizione_cpv AS description
    FROM contracts WHERE descrizione_cpv IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cpv8 ORDER BY count(*) DESC, description) = 1
)
SELECT authority_id,
    (row_number() OVER (PARTITION BY authority_id ORDER BY euros DESC, cpv8))::INT AS place,
    cpv8, description, lots, euros
FROM bought LEFT JOIN described USING (cpv8) QUALIFY place <= 5
"""

COMPANY_BUYERS = f"""{LAYER_CTES}
SELECT company_id, authority_id, count(*) AS lots, count(*) FILTER (is_direct) AS direct_lots,
    count(*) FILTER (n_recipients > 1) AS shared_lots, {total("importo_lotto")} AS euros,
    min(data_pubblicazione) AS first_published, max(data_pubblicazione) AS last_published
FROM awards WHERE company_id IS NOT NULL AND authority_id IS NOT NULL GROUP BY 1, 2
"""

PUBLISHED_AUTHORITY_PAGE = f"""
WITH veneto AS (
    SELECT * FROM ({REGIONAL_CONTRACTS}) WHERE region = 'VEN' AND authority_id IS NOT NULL
)
SELECT cig, row_number() OVER (ORDER BY data_pubblicazione DESC NULLS LAST, cig) AS place,
    * EXCLUDE (cig, region, luogo_istat, cpv8)
FROM veneto
WHERE authority_id = (SELECT authority_id FROM veneto GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""
