"""DuckDB SQL equivalents of the jobs in `lake` that do not extract zip files."""

from tenderlens.jobs.first_release import CUT_AT
from tenderlens.operators.catalog import UNREADABLE

CATALOG_RESOURCES = f"""
WITH replies AS (
    SELECT dataset, fetched_at, try_cast(body AS JSON) -> '$.result.resources' AS listed
    FROM catalog_replies
), entries AS (
    SELECT dataset, fetched_at, unnest(listed -> '$[*]') AS entry
    FROM replies WHERE json_type(listed) = 'ARRAY'
)
SELECT dataset, fetched_at, entry ->> 'url' AS url, true AS readable, NULL AS error
FROM entries WHERE (entry ->> 'format') = 'CSV' AND (entry ->> 'url') LIKE '%.zip'
UNION
SELECT dataset, fetched_at, NULL, false, '{UNREADABLE}'
FROM replies WHERE json_type(listed) IS DISTINCT FROM 'ARRAY'
"""

PENDING_FILES = f"""
SELECT wanted AS path, min(url) AS url, folder AS dataset, file_name,
    wanted || '.part' IN (SELECT path FROM raw_files) AS interrupted
FROM (
    SELECT url, split_part(url, '/', -3) AS folder, split_part(url, '/', -1) AS file_name,
        'raw/portal/' || folder || '/' || file_name AS wanted
    FROM ({CATALOG_RESOURCES}) WHERE url LIKE '%/%/%/%'
)
WHERE wanted NOT IN (SELECT path FROM raw_files) GROUP BY wanted, folder, file_name
"""

_LATEST_HASH = "first(sha256 ORDER BY fetched_at DESC, sha256 DESC)"
_FINISHED_FILES = """(
    SELECT path, sha256(content) AS actual_sha256, octet_length(content) AS actual_bytes
    FROM raw_files WHERE path NOT LIKE '%.part'
)"""

VERIFY_MANIFEST = f"""
SELECT path,
    CASE WHEN listed_sha256 = actual_sha256 THEN 'ok' WHEN listed_sha256 IS NULL THEN 'unlisted'
        WHEN actual_sha256 IS NULL THEN 'missing' ELSE 'mismatch' END AS status,
    listed_sha256, actual_sha256
FROM (SELECT path, {_LATEST_HASH} AS listed_sha256 FROM manifest_lines GROUP BY path)
FULL JOIN {_FINISHED_FILES} USING (path)
"""

MANIFEST_CHANGES = f"""
SELECT path, if(old_sha256 IS NULL, 'new', 'changed') AS change_type, old_sha256, new_sha256
FROM (SELECT path, {_LATEST_HASH} AS new_sha256 FROM manifest_lines GROUP BY path)
LEFT JOIN (
    SELECT path, {_LATEST_HASH} AS old_sha256
    FROM manifest_lines WHERE fetched_at < TIMESTAMP '{CUT_AT}' GROUP BY path
) USING (path)
WHERE old_sha256 IS DISTINCT FROM new_sha256 AND path NOT LIKE '%.part'
"""

MIRROR_RAW_FILES = f"""
SELECT path,
    CASE WHEN m.sha256 = actual_sha256 THEN 'unchanged'
        WHEN m.sha256 <> actual_sha256 THEN 'changed'
        WHEN m.sha256 IS NULL THEN 'new' ELSE 'kept' END AS action,
    coalesce(actual_sha256, m.sha256) AS sha256, coalesce(actual_bytes, m.bytes) AS bytes
FROM mirror_files m FULL JOIN {_FINISHED_FILES} USING (path)
"""
