"""DuckDB reference queries for the exact (non-approximate) jobs in `signals`."""

from tenderlens.jobs.inputs_sql import LAYER_CTES, total

_PEER_WINDOW_FRAME = (
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW"
)

DIRECT_AWARD_PEER_SIGNAL = f"""{LAYER_CTES}
SELECT *, count(*) OVER rest AS peers, avg(direct_share) OVER rest AS peer_share
FROM (
    SELECT authority_id, coalesce(region_code, 'NONE') AS region, pub_year, count(*) AS lots,
        count(*) FILTER (is_direct) AS direct_lots, avg(is_direct::INT) AS direct_share
    FROM contracts LEFT JOIN region_codes USING (sezione_regionale)
    WHERE authority_id IS NOT NULL AND pub_year IS NOT NULL GROUP BY 1, 2, 3
)
WINDOW rest AS (PARTITION BY region, pub_year {_PEER_WINDOW_FRAME})
"""

DIRECT_AWARD_THRESHOLD_SIGNAL = f"""{LAYER_CTES}, direct_awards AS (
    SELECT *, CASE
        WHEN importo_lotto IS NULL OR importo_lotto <= 140000 THEN NULL
        WHEN cig_accordo_quadro <> cig THEN 'framework'
        WHEN cig IN (SELECT cig FROM real_winners WHERE tipo_soggetto = 'STAZIONE APPALTANTE')
            THEN 'in_house'
        WHEN flag_urgenza = '1' OR (settore = 'SETTORI SPECIALI'
                AND importo_lotto <= if(oggetto_principale_contratto = 'LAVORI', 5538000, 443000))
            OR (oggetto_principale_contratto = 'LAVORI' AND importo_lotto <= 150000) THEN 'exempt'
        ELSE 'unexplained' END AS reason
    FROM contracts WHERE is_direct AND authority_id IS NOT NULL
)
SELECT *, count(*) OVER rest AS peers, avg(unexplained_share) OVER rest AS peer_share
FROM (
    SELECT authority_id, pub_year, count(*) AS direct_lots, count(reason) AS over_limit_lots,
        count(*) FILTER (reason = 'framework') AS framework_lots,
        count(*) FILTER (reason = 'in_house') AS in_house_lots,
        count(*) FILTER (reason = 'exempt') AS exempt_lots,
        count(*) FILTER (reason = 'unexplained') AS unexplained_lots,
        {total("if(reason = 'unexplained', importo_lotto, NULL)")} AS unexplained_euros,
        unexplained_lots / direct_lots AS unexplained_share
    FROM direct_awards GROUP BY 1, 2
)
WINDOW rest AS (PARTITION BY pub_year {_PEER_WINDOW_FRAME})
"""

SUPPLIER_CONCENTRATION = f"""{LAYER_CTES}, per_company AS (
    SELECT authority_id, pub_year, sum(importo_lotto::DOUBLE / n_recipients) AS worth
    FROM awards
    WHERE authority_id NOTNULL AND company_id NOTNULL AND pub_year NOTNULL AND importo_lotto > 0
    GROUP BY authority_id, pub_year, company_id
)
SELECT *, avg(top_share) OVER (PARTITION BY pub_year {_PEER_WINDOW_FRAME}) AS peer_top_share
FROM (
    SELECT authority_id, pub_year, count(*) AS companies, sum(worth) AS euros,
        max(worth) / sum(worth) AS top_share
    FROM per_company GROUP BY 1, 2
)
"""
