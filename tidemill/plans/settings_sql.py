"""DuckDB reference queries for :mod:`tidemill.plans.settings`, written for readability rather than performance."""

VARIABLE_IMPORT = """
    WITH resolved AS (
        SELECT environment, revision, var_key, coalesce(replace(val, '${ENV}', environment), 'None') AS val
        FROM (SELECT *, unnest(['dev', 'qa', 'prod']) AS environment FROM variable_defs)
        WHERE (section IS NULL OR section IN ('common', environment || '_only'))
          AND length(var_key) <= 250 AND var_key <> 'environment'
        QUALIFY row_number() OVER (
            PARTITION BY environment, revision, var_key ORDER BY section = 'common' NULLS FIRST, entry_id DESC) = 1
        UNION ALL
        SELECT name, unnest([1, 2]), 'environment', name FROM (VALUES ('dev'), ('qa'), ('prod')) AS environments (name)
    )
    SELECT environment, var_key, if(environment = 'prod', coalesce(a.val, b.val), coalesce(b.val, a.val)) AS val,
           CASE WHEN a.val IS NULL THEN 'created' WHEN b.val IS NULL THEN 'kept'
                WHEN environment = 'prod' THEN 'skipped' ELSE 'updated' END AS action
    FROM (FROM resolved WHERE revision = 1) a
    FULL JOIN (FROM resolved WHERE revision = 2) b USING (environment, var_key)
"""

ENVIRONMENT_DRIFT = """
    WITH resolved AS (
        SELECT environment, var_key, coalesce(val, 'None') AS val
        FROM (SELECT *, unnest(['dev', 'qa', 'prod']) AS environment FROM variable_defs WHERE revision = 2)
        WHERE (section IS NULL OR section IN ('common', environment || '_only')) AND var_key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY environment, var_key ORDER BY section = 'common' NULLS FIRST, entry_id DESC) = 1
    )
    SELECT var_key, max(val) FILTER (environment = 'dev') AS dev, max(val) FILTER (environment = 'qa') AS qa,
           max(val) FILTER (environment = 'prod') AS prod, if(count(*) < 3, 'missing', 'different') AS drift
    FROM resolved GROUP BY var_key HAVING count(*) < 3 OR count(DISTINCT val) > 1
"""

_VALIDATION_ISSUES = """concat_ws(',',
        if(coalesce(conn_id, '') = '', 'missing_conn_id', NULL),
        if(coalesce(conn_type, '') = '', 'missing_conn_type', NULL),
        if(regexp_matches(conn_id, '[^A-Za-z0-9_]'), 'bad_conn_id', NULL),
        if(conn_type IN ('postgres', 'http') AND coalesce(host, '') = '', 'missing_host', NULL),
        if(conn_type = 'postgres' AND coalesce(schema_name, '') = '', 'missing_schema_name', NULL),
        if(conn_type IN ('postgres', 'aws') AND coalesce(login, '') = '', 'missing_login', NULL),
        if(conn_type = 'aws' AND coalesce(password, '') = '', 'missing_password', NULL),
        if(conn_type = 'google_cloud_platform' AND extra IS NULL, 'missing_extra', NULL))"""

CONNECTION_VALIDATION = f"""
    SELECT entry_id, conn_id, issues = '' AS valid, issues FROM (SELECT *, {_VALIDATION_ISSUES} AS issues FROM connection_defs)
"""

CONNECTION_IMPORT = f"""
    WITH overridden AS (
        SELECT * REPLACE (coalesce(prod_config.host, host) AS host, coalesce(prod_config.login, login) AS login,
                          coalesce(prod_config.port, port) AS port)
        FROM connection_defs WHERE environments IS NULL OR list_contains(environments, 'prod')
    ), resolved AS (
        SELECT entry_id, revision, port,
               replace(COLUMNS('^(conn_id|conn_type|host|schema_name|login|password|extra)$'), '{{ENV}}', 'prod')
        FROM overridden
    )
    SELECT conn_id, entry_id, conn_type, host, schema_name, login, port, extra,
           CASE WHEN revision = 1 THEN 'kept' WHEN min(revision) OVER (PARTITION BY conn_id) = 1 THEN 'updated'
                ELSE 'created' END AS action
    FROM resolved WHERE revision IN (1, 2) AND {_VALIDATION_ISSUES} = ''
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY revision DESC, if(revision = 1, entry_id, -entry_id)) = 1
"""

CONNECTION_MIGRATION = """
    WITH parsed AS (
        SELECT *, try_cast(extra AS JSON) AS settings,
               (conn_type IN ('google_cloud_storage', 'bigquery')) IS TRUE AS recoded,
               if(recoded, 'google_cloud_platform', conn_type) AS new_type,
               CASE WHEN extra IS NULL THEN 'none' WHEN json_type(settings) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                    WHEN new_type = 'google_cloud_platform' AND 'project' IN json_keys(settings)
                         AND 'project_id' NOT IN json_keys(settings) THEN 'backfilled'
                    ELSE 'unchanged' END AS extra_status,
               settings -> if(extra_status = 'backfilled', '$.project', '$.project_id') AS project
        FROM connection_defs
    )
    SELECT entry_id, conn_id, new_type AS conn_type, recoded, extra_status,
           if(json_type(project) = 'VARCHAR', project ->> '$', NULL) AS project_id,
           if(extra_status = 'backfilled',
              '{"project_id": ' || coalesce(project::VARCHAR, 'null') || ', ' || extra[instr(extra, '{') + 1:], extra)
           AS extra
    FROM parsed
"""
