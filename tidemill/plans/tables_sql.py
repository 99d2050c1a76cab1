"""DuckDB reference queries for :mod:`tidemill.plans.tables`, written for readability rather than performance."""

TABLE_WRITE_MODES = """
    SELECT unnest(range(1, 12))::INT AS step,
           unnest([false, true, false, true, true, true, false, true, true, true, true]) AS succeeded,
           unnest([false, true, true, true, true, true, true, true, true, false, true]) AS table_exists,
           unnest([NULL, 0, 0, n, 2 * n, with_status, with_status, with_status, 0, NULL, n]) AS row_count
    FROM (SELECT count(*) AS n, count(status) AS with_status FROM sync_source)
"""


def column_statistics_sql(table: str) -> str:
    """Build a query that returns one row per column of ``table``, with its data type and statistics."""
    return f"""
    SELECT '{table}' AS table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
           unnest([replace(replace(split_part(lower(kind), ' ', 1), 'varchar', 'string'), 'integer', 'int')
                   FOR kind IN kinds]) AS data_type,
           true AS is_nullable, row_count, row_count - unnest(filled) AS null_count,
           unnest([if(kind = 'VARCHAR', lengths[place], NULL) FOR kind, place IN kinds])::INT AS max_length,
           unnest(different) AS distinct_count
    FROM (SELECT list(column_name) AS names, list(column_type) AS kinds FROM (DESCRIBE {table}))
    POSITIONAL JOIN (
        SELECT count(*) AS row_count, [UNPACK(count(COLUMNS(*)))] AS filled,
               [UNPACK(max(length(COLUMNS(*)::VARCHAR)))] AS lengths, [UNPACK(count(DISTINCT COLUMNS(*)))] AS different
        FROM {table})
    """


TABLE_DESCRIBE = " UNION ALL ".join(
    f"SELECT * EXCLUDE (distinct_count) FROM ({column_statistics_sql(table)})"
    for table in ("etl_source", "sync_source", "dag_runs", "task_instances")
)

CHANGED_BOOKINGS = """
    WITH winners AS (
        SELECT * FROM source_changes WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1
    )
    SELECT *, NULL::BIGINT AS last_change_seq FROM etl_source ANTI JOIN winners USING (id)
    UNION ALL
    SELECT * EXCLUDE (change_seq, op), change_seq FROM winners WHERE op <> 'delete'
"""

APPLY_CHANGES = f"SELECT * EXCLUDE (last_change_seq) FROM ({CHANGED_BOOKINGS})"


def _column_diff_sql(name: str) -> str:
    if name in ("revenue", "cost"):
        is_distinct = f"if(isnan(a.{name}), NULL, a.{name}) IS DISTINCT FROM if(isnan(b.{name}), NULL, b.{name})"
        return f"if({is_distinct} AND (abs(a.{name} - b.{name}) <= 0.001) IS NOT TRUE, '{name}', NULL)"
    return f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"


_COMPARED_COLUMNS = "data_date account_id region quantity revenue cost ship_date tax_amount note updated_at".split()

RESULT_DIFF = f"""
    SELECT id, outcome, if(outcome = 'changed', names, NULL) AS changed_columns
    FROM (
        SELECT coalesce(a.id, b.id) AS id, concat_ws(',', {", ".join(map(_column_diff_sql, _COMPARED_COLUMNS))}) AS names,
               CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                    WHEN names = '' THEN 'same' ELSE 'changed' END AS outcome
        FROM etl_source a FULL JOIN ({CHANGED_BOOKINGS}) b ON a.id = b.id
    )
"""

TABLE_COPY = """
    SELECT id, data_date, revenue, region FROM etl_source WHERE quantity > 0
    UNION ALL
    SELECT id, data_date, cost, NULL FROM etl_source WHERE quantity IS NULL OR quantity > 5
"""

STAGED_SQL_STEPS = """
    SELECT account_id, date_trunc('month', data_date)::DATE AS month_start, count(*) AS bookings,
           sum(quantity)::BIGINT AS units, round(sum(if(isnan(revenue), NULL, revenue)), 2) AS revenue
    FROM etl_source WHERE account_id IS NOT NULL AND quantity >= 1 GROUP BY ALL HAVING count(*) >= 2
"""

DATABASE_BATCH_INSERT = """
    SELECT dag_id, state, count(*) AS row_count, sum(try_number)::BIGINT AS tries, max(end_date) AS last_end
    FROM task_instances GROUP BY ALL
"""

TABLE_READINESS_CHECKS = """
    WITH days AS (
        SELECT run_date, count(id) AS total, count(id) FILTER (quantity > 0) AS positive,
               first(region ORDER BY id) AS region, first(note ORDER BY id) AS note
        FROM (SELECT DATE '2024-01-01' + range::INT AS run_date FROM range(366))
        LEFT JOIN etl_source ON data_date = run_date GROUP BY run_date
    )
    SELECT run_date,
           unnest(['rows_exist', 'min_rows', 'value_equals', 'value_contains', 'value_is_null']) AS check_name,
           unnest([total::VARCHAR, positive::VARCHAR, region, region, note]) AS observed,
           unnest([total > 0, positive >= 10, (region = 'northmarch') IS TRUE, contains(region, 'march') IS TRUE,
                   total > 0 AND note IS NULL]) AS passed
    FROM days
"""
