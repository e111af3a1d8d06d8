"""DuckDB reference queries for the jobs in `coverage`."""

from tenderlens.jobs.inputs_sql import IS_DELTA, LAYER_CTES, total
from tenderlens.operators.coverage import LABEL_COLUMNS

PUBLICATION_MONTH_COVERAGE = f"""{LAYER_CTES}, dated AS (
    SELECT date_trunc('month', data_pubblicazione)::DATE AS pub_month,
        cig NOT IN (SELECT cig FROM lot_versions WHERE NOT {IS_DELTA}) AS delta_only
    FROM contracts
), named AS (
    SELECT if(src SIMILAR TO 'cig_csv_[0-9]{{4}}_[0-9]{{2}}',
            try_strptime(src[9:], '%Y_%m'), NULL) AS monthly,
        if(src SIMILAR TO '[0-9]{{6}}01-cig_csv',
            try_strptime(src[:8], '%Y%m%d') - INTERVAL 1 MONTH, NULL) AS by_delta
    FROM (SELECT DISTINCT src FROM lots)
), filed AS (
    SELECT coalesce(monthly, by_delta)::DATE AS pub_month FROM named WHERE pub_month IS NOT NULL
    UNION SELECT unnest(
        generate_series(date_trunc('year', min(by_delta)), min(by_delta), INTERVAL 1 MONTH))::DATE
    FROM named
), calendar AS (
    SELECT unnest(generate_series(min(pub_month), max(pub_month), INTERVAL 1 MONTH))::DATE
        AS pub_month
    FROM filed
)
SELECT pub_month, count(delta_only) AS lots, count(*) FILTER (delta_only) AS delta_only_lots,
    count(calendar.pub_month) > 0 AS expected, count(filed.pub_month) > 0 AS has_file,
    expected AND NOT (has_file AND count(delta_only) > 0) AS is_gap
FROM calendar LEFT JOIN filed USING (pub_month) FULL JOIN dated USING (pub_month) GROUP BY 1
"""

RECIPIENT_COVERAGE = f"""{LAYER_CTES}, kinds AS (
    SELECT cig, if(count(DISTINCT recipient_kind) > 1, 'mixed', any_value(recipient_kind)) AS kind
    FROM recipients GROUP BY cig
)
SELECT pub_year, coalesce(kind, 'nobody') AS won_by, count(*) AS lots,
    {total("importo_lotto")} AS euros
FROM contracts LEFT JOIN kinds USING (cig) GROUP BY 1, 2
"""

_CODE_LABEL_QUERIES = [
    f"SELECT '{label}' AS column_name, cod_{label} AS code, {label} AS name FROM bronze"
    for label in LABEL_COLUMNS
]
CODE_LABELS = f"""{LAYER_CTES}, uses AS (
    SELECT column_name, code, name, count(*) AS n
    FROM ({" UNION ALL ".join(_CODE_LABEL_QUERIES)}) WHERE code IS NOT NULL GROUP BY 1, 2, 3
)
SELECT column_name, code, first(name ORDER BY n DESC, name) FILTER (name IS NOT NULL) AS label,
    count(name) AS n_labels, sum(n)::BIGINT AS n_rows
FROM uses GROUP BY 1, 2
"""
