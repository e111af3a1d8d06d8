"""DuckDB reference queries for the jobs in `amounts` that return exact results."""

from tenderlens.jobs.inputs_sql import LAYER_CTES, percent, total

AMOUNT_FLAGS = f"""{LAYER_CTES}
SELECT cig, importo_lotto, importo_complessivo_gara, large_direct_award, lot_above_tender, flagged
FROM contracts
"""

AMOUNT_BANDS = f"""{LAYER_CTES}
SELECT is_direct, count(*) AS lots, {total("importo_lotto")} AS euros,
    count(*) FILTER (importo_lotto > 140000) AS over_140k,
    count(*) FILTER (importo_lotto > 1000000) AS over_1m,
    count(*) FILTER (importo_lotto > 100000000) AS over_100m,
    {total("if(importo_lotto > 100000000, importo_lotto, NULL)")} AS euros_over_100m
FROM contracts GROUP BY is_direct
"""

_TOP_SHARE = percent("top_euros * 100", "(total_euros * 100)::HUGEINT")
TOP_LOT_CONCENTRATION = f"""{LAYER_CTES}
SELECT {total("if(place <= 10, importo_lotto, NULL)")} AS top_euros,
    {total("importo_lotto")} AS total_euros, if(total_euros > 0, {_TOP_SHARE}, NULL) AS pct
FROM (SELECT *, row_number() OVER (ORDER BY importo_lotto DESC NULLS LAST) AS place FROM contracts)
"""

TENDER_RECONCILIATION = f"""{LAYER_CTES}
SELECT numero_gara, count(*) AS lots, max(n_lotti_componenti) AS declared_lots,
    sum(importo_lotto)::DECIMAL(28,2) AS lot_euros, max(importo_complessivo_gara) AS tender_euros,
    count(DISTINCT importo_complessivo_gara) AS distinct_totals,
    CASE sign(lot_euros - tender_euros) WHEN 0 THEN 'equal' WHEN 1 THEN 'lots_above'
        WHEN -1 THEN 'lots_below' ELSE 'unknown' END AS status
FROM contracts WHERE numero_gara IS NOT NULL GROUP BY numero_gara
"""

FRAMEWORK_CALL_OFFS = f"""{LAYER_CTES}
SELECT c.cig_accordo_quadro AS framework_cig, count(*) AS call_offs,
    count(DISTINCT c.authority_id) AS authorities, {total("c.importo_lotto")} AS call_off_euros,
    count(f.cig) > 0 AS framework_found, max(f.importo_lotto) AS framework_euros,
    coalesce(call_off_euros > framework_euros, false) AS above_framework
FROM contracts c LEFT JOIN contracts f ON f.cig = c.cig_accordo_quadro
WHERE c.cig_accordo_quadro <> c.cig GROUP BY 1
"""
