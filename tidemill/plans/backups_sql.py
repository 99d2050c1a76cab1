"""DuckDB reference queries for :mod:`tidemill.plans.backups`, written for readability rather than performance."""

_MANIFESTS_CTE = """manifests AS (
        SELECT object_name, regexp_replace(object_name, '[^/]*$', '') AS folder, try_cast(content AS JSON) AS manifest
        FROM bucket_objects WHERE starts_with(object_name, 'backups/') AND ends_with(object_name, '_manifest.json')
    )"""

BACKUP_RETENTION = f"""
    WITH {_MANIFESTS_CTE}, expired AS (
        SELECT * FROM manifests
        WHERE try_strptime(manifest ->> '$.timestamp', '%Y-%m-%dT%H:%M:%S')
              < DATE '2024-04-01' - CASE manifest ->> '$.environment' WHEN 'prod' THEN 30 WHEN 'qa' THEN 14 ELSE 7 END
    ), doomed AS (
        SELECT object_name FROM expired UNION SELECT folder || unnest(manifest ->> '$.files[*].file_name') FROM expired
    )
    SELECT object_name, size_bytes, if(object_name IN (FROM doomed), 'expire', 'keep') AS action
    FROM bucket_objects WHERE starts_with(object_name, 'backups/')
"""

BACKUP_VALIDATION = f"""
    WITH {_MANIFESTS_CTE}, sound AS (
        SELECT * FROM manifests
        WHERE (manifest ->> '$.backup_id') || (manifest ->> '$.timestamp') || (manifest ->> '$.backup_type') IS NOT NULL
          AND json_type(manifest, '$.files') = 'ARRAY'
    ), entries AS (
        SELECT object_name, folder, unnest(manifest -> '$.files[*]') AS entry, true AS listed FROM sound
    ), counts AS (
        SELECT s.object_name, count(listed) AS listed_files, count(listed) - count(size_bytes) AS missing_files,
               count(*) FILTER (size_bytes <> try_cast(entry ->> '$.file_size' AS DOUBLE)) AS wrong_size_files
        FROM sound s LEFT JOIN entries e USING (object_name)
        LEFT JOIN bucket_objects o ON o.object_name = e.folder || (entry ->> '$.file_name') GROUP BY ALL
    )
    SELECT object_name,
           CASE WHEN missing_files = 0 THEN 'ok' WHEN missing_files > 0 THEN 'incomplete' ELSE 'invalid' END
           AS status, listed_files, missing_files, wrong_size_files
    FROM manifests LEFT JOIN counts USING (object_name)
"""

_PARSED_BACKUP_NAMES = """
    SELECT regexp_extract(object_name, '^backups/([^/]+)/', 1) AS deployment, object_name,
           try_strptime(regexp_extract(object_name, '_([0-9]{8}_[0-9]{6})_manifest[.]json$', 1), '%Y%m%d_%H%M%S')
           AS taken
    FROM bucket_objects WHERE deployment <> '' AND taken IS NOT NULL
"""

NEAREST_BACKUP = f"""
    SELECT deployment, target_date, object_name, taken AT TIME ZONE 'UTC' AS backup_time,
           (taken::DATE - target_date)::INT AS days_off
    FROM (SELECT *, DATE '2024-02-01' + unnest(range(60))::INT AS target_date FROM ({_PARSED_BACKUP_NAMES}))
    QUALIFY row_number() OVER (PARTITION BY deployment, target_date ORDER BY abs(days_off), taken, object_name) = 1
"""

LATEST_BACKUP = f"""
    SELECT deployment, first(object_name ORDER BY taken DESC, object_name) AS object_name,
           max(taken) AT TIME ZONE 'UTC' AS backup_time, count(*) AS backups
    FROM ({_PARSED_BACKUP_NAMES}) GROUP BY deployment
"""
