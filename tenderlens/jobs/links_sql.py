"""DuckDB SQL equivalents of the jobs in `links` that produce exact results."""

from tenderlens.jobs.inputs_sql import AUTHORITY_ID, LAYER_CTES, amount, cleaned, total

LINKED_LOT_CHAINS = f"""{LAYER_CTES}, links AS (
    SELECT cig, cig_collegamento AS parent
    FROM contracts WHERE cig_collegamento IN (SELECT cig FROM contracts)
), descent AS (
    SELECT DISTINCT parent AS cig, parent AS root_cig, 0 AS depth
    FROM links WHERE parent NOT IN (SELECT cig FROM links)
    UNION ALL
    SELECT links.cig, root_cig, depth + 1 FROM descent JOIN links ON links.parent = descent.cig
), chains AS (
    SELECT root_cig, count(*) AS chain_lots, {total("importo_lotto")} AS chain_euros
    FROM descent JOIN contracts USING (cig) GROUP BY root_cig
)
SELECT cig, root_cig, depth, chain_lots, chain_euros, root_cig IS NULL AS loops
FROM (SELECT cig FROM links UNION SELECT parent FROM links)
LEFT JOIN descent USING (cig) LEFT JOIN chains USING (root_cig)
"""

# Propagate labels from each node with no smaller neighbour. Requires symmetric `edges`.
_CONNECTED_COMPONENTS_CTES = """
reached AS (
    SELECT a AS node, a AS origin FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = node WHERE b > origin
), components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)
"""

JOINT_VENTURE_NETWORKS = f"""{LAYER_CTES}, members AS (
    SELECT cig, code FROM recipients WHERE recipient_kind = 'company' AND (is_lead OR is_member)
), edges AS (
    SELECT DISTINCT x.code AS a, y.code AS b
    FROM members x JOIN members y ON x.cig = y.cig AND x.code <> y.code
), {_CONNECTED_COMPONENTS_CTES}
SELECT node AS company_id, component AS network_id,
    count(*) OVER (PARTITION BY component) AS network_size,
    (SELECT count(*) FROM edges WHERE a = node) AS partners
FROM components
"""

AUTHORITY_IDENTITY_GROUPS = f"""{LAYER_CTES}, ties AS (
    FROM (SELECT DISTINCT {AUTHORITY_ID} AS node, codice_ausa FROM bronze) WHERE node IS NOT NULL
), edges AS (
    SELECT x.node AS a, y.node AS b FROM ties x JOIN ties y USING (codice_ausa)
    UNION SELECT node, node FROM ties
), {_CONNECTED_COMPONENTS_CTES}, sizes AS (
    SELECT component, count(DISTINCT node) AS tax_codes,
        count(DISTINCT codice_ausa) AS registry_numbers
    FROM components JOIN ties USING (node) GROUP BY component
)
SELECT node AS authority_id, component AS group_id, tax_codes, registry_numbers
FROM components JOIN sizes USING (component)
"""

_FUNDING_CTES = f"""{LAYER_CTES}, declared AS (
    SELECT DISTINCT * FROM (SELECT {cleaned("cig")} cig, {cleaned("cup")} cup FROM lot_projects)
    WHERE regexp_full_match(cup, '[A-Z0-9]{{15}}')
), granted AS (
    SELECT {cleaned("cup")} AS cup, {cleaned("fund")} AS fund, {amount("amount")} AS euros
    FROM project_funds WHERE {cleaned("fund")} IS NOT NULL
)"""

LINK_PROJECTS_AND_FUNDS = f"""{_FUNDING_CTES}
SELECT cig, cup, fund, count(fund) AS grants, {total("euros")} AS granted_euros,
    projects.cup IS NOT NULL AS registered, {cleaned("title")} AS project_title, authority_id,
    pub_year, importo_lotto, flag_pnrr_pnc IS NOT DISTINCT FROM '1' AS flagged_recovery
FROM declared JOIN contracts USING (cig) LEFT JOIN granted USING (cup)
    LEFT JOIN projects USING (cup)
GROUP BY ALL
"""

FUND_RECIPIENTS = f"""{_FUNDING_CTES}, parts AS (
    SELECT cig, fund, coalesce(recipient_kind, 'none') AS recipient_kind, company_id, c.is_direct,
        c.flagged, coalesce(c.importo_lotto, 0)::DOUBLE / coalesce(n_recipients, 1) AS part
    FROM (SELECT DISTINCT cig, fund FROM declared JOIN granted USING (cup))
    JOIN contracts c USING (cig) LEFT JOIN awards USING (cig)
)
SELECT fund, recipient_kind, company_id, count(DISTINCT cig) AS lots,
    count(DISTINCT cig) FILTER (is_direct) AS direct_lots, sum(part) AS euros,
    sum(if(flagged, 0, part)) AS euros_unflagged
FROM parts GROUP BY 1, 2, 3
"""
