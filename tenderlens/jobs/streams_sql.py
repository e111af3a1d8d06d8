"""DuckDB reference queries for the final results of the jobs in `streams`."""

from tenderlens.jobs.inputs_sql import LAYER_CTES, total

YEARLY_AUTHORITY_TOTALS = f"""{LAYER_CTES}
SELECT authority_id, pub_year, count(*) AS lots, count(*) FILTER (is_direct) AS direct_lots,
    {total("importo_lotto")} AS euros
FROM contracts WHERE authority_id IS NOT NULL GROUP BY 1, 2
"""

WINNER_LOT_MATCH = f"""{LAYER_CTES}, won AS (
    SELECT cig, count(*) AS n FROM clean_winners WHERE cig SIMILAR TO '[A-Z0-9]{{10}}' GROUP BY cig
)
SELECT cig, coalesce(n, 0) AS winner_rows, esito,
    CASE WHEN n IS NULL THEN 'no_winner' WHEN last_src IS NULL THEN 'no_lot'
        WHEN esito IS NULL THEN 'no_outcome' WHEN esito = 'AGGIUDICATA' THEN 'awarded'
        ELSE 'other_outcome' END AS status
FROM won FULL JOIN contracts USING (cig) WHERE n > 0 OR esito = 'AGGIUDICATA'
"""

MIRROR_STALENESS = """
WITH commits AS (
    SELECT DISTINCT split_part(path, '/', -2) AS dataset, committed_at FROM mirror_files
), stretches AS (
    SELECT dataset, committed_at AS quiet_from,
        lead(committed_at) OVER (PARTITION BY dataset ORDER BY committed_at) AS quiet_until,
        epoch_us(coalesce(quiet_until, max(committed_at) OVER ())) - epoch_us(quiet_from) AS micros
    FROM commits
)
SELECT dataset, quiet_from, quiet_until, (micros // 86400000000)::INT AS quiet_days
FROM stretches WHERE micros > 40 * 86400000000
"""
