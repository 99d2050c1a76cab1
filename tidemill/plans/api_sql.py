"""DuckDB reference queries for :mod:`tidemill.plans.api`, written for readability rather than performance."""


def _attempts_query(method: str) -> str:
    return f"""
        SELECT request_id, first(url ORDER BY call_id) AS url, first(payload ORDER BY call_id) AS payload,
               list(struct_pack(status_code, content_type, body) ORDER BY call_id) AS replies,
               CASE WHEN replies[1].status_code NOT IN (500, 502, 503, 504) THEN 1
                    WHEN replies[2].status_code NOT IN (500, 502, 503, 504) THEN 2 ELSE 3 END AS attempts,
               if(replies[attempts].status_code IS NULL, NULL, replies[attempts]) AS reply
        FROM http_calls WHERE http_method = '{method}' GROUP BY request_id"""


API_FETCH = f"""
    SELECT request_id, url, attempts, [0, 1, 3][attempts] AS wait_seconds, reply.*,
           CASE WHEN reply IS NULL THEN 'connection_error' WHEN reply.status_code < 400 THEN 'ok' ELSE 'http_error' END
           AS outcome
    FROM ({_attempts_query("GET")})
"""

API_PUBLISH = f"""
    SELECT request_id, url, strlen(payload) AS payload_bytes, if(payload IS NULL, 0, attempts) AS attempts,
           if(payload IS NULL, NULL, reply.status_code) AS status_code,
           CASE WHEN payload IS NULL THEN 'no_payload' WHEN reply.status_code < 400 THEN 'delivered' ELSE 'failed' END
           AS outcome
    FROM ({_attempts_query("POST")})
"""

_PARSED_CALLS = "(SELECT *, try_cast(body AS JSON) AS document FROM http_calls)"


def _json_string(json_expr: str, path: str) -> str:
    return f"if(json_type({json_expr}, '{path}') = 'VARCHAR', json_extract_string({json_expr}, '{path}'), NULL)"


def _json_number(json_expr: str, path: str) -> str:
    cast_expr = f"try_cast(json_extract_string({json_expr}, '{path}') AS DOUBLE)"
    return f"if(json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {cast_expr}, NULL)"


RESPONSE_STATUS_CHECK = f"""
    SELECT call_id, status_code, (status_code = 200) IS TRUE AS passed,
           CASE WHEN status_code >= 400
                THEN if(document IS NULL, nullif(body, '')[:200], {_json_string("document", "$.error")}) END AS error_detail
    FROM {_PARSED_CALLS}
"""

RESPONSE_CONTENT_CHECKS = f"""
    SELECT call_id, regexp_matches(body, 'batch [0-9]+ completed') IS TRUE AS pattern_found,
           ({_json_string("document", "$.status")} = 'ready') IS TRUE AS status_ready,
           list_contains(json_keys(document), 'next') IS TRUE AS has_next,
           list_contains(document ->> '$.data.records[*].state', 'held') IS TRUE AS any_held
    FROM {_PARSED_CALLS}
"""

RESPONSE_EXTRACT = f"""
    SELECT call_id, kind, if(kind = 'text', body, NULL) AS body_text, len(records)::INT AS record_count,
           {_json_string("records[1]", "$.state")} AS first_state,
           if(kind = 'text', NULL,
              (len([1 FOR record IN records IF {_json_number("record", "$.amount")} >= 0]) = len(records)) IS TRUE) AS passed
    FROM (
        SELECT *, if(content_type ILIKE '%application/json%' AND document IS NOT NULL, 'json', 'text') AS kind,
               if(kind = 'json' AND json_type(document, '$.data.records') = 'ARRAY',
                  document -> '$.data.records[*]', NULL) AS records
        FROM {_PARSED_CALLS} WHERE status_code < 400
    )
"""

API_RECORDS_UPSERT = f"""
    WITH listed AS (
        SELECT call_id, called_at, unnest(records) AS record, generate_subscripts(records, 1) AS place
        FROM (SELECT *, document -> '$.data.records[*]' AS records FROM {_PARSED_CALLS})
        WHERE http_method = 'GET' AND status_code = 200 AND content_type ILIKE '%application/json%'
    )
    SELECT try_cast(record ->> '$.id' AS BIGINT) AS record_id, {_json_string("record", "$.state")} AS state,
           {_json_number("record", "$.amount")} AS amount, call_id, called_at,
           count(*) OVER (PARTITION BY record_id) AS versions
    FROM listed WHERE json_type(record, '$.id') IN ('BIGINT', 'UBIGINT') AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY called_at DESC, call_id DESC, place DESC) = 1
"""

API_FILE_UPLOAD = """
    SELECT object_name, 'delivered' AS outcome, 200 AS status_code, regexp_replace(object_name, '[^/]*$', '') AS folder,
           regexp_extract(object_name, '[^/]*$') AS file_name, content_type AS source_type, size_bytes AS declared_size,
           strlen(content) AS file_bytes, sha256(content) AS sha256
    FROM bucket_objects WHERE content IS NOT NULL
    UNION ALL BY NAME
    SELECT object_name, 'missing_file' AS outcome FROM bucket_objects WHERE content IS NULL
"""
