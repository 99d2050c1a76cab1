"""The results of :mod:`tidemill.plans.history` in DuckDB SQL, written for plainness rather than speed."""

SCHEMA_UPGRADE = """
    SELECT id, dag_id, run_id, state, NULL::TIMESTAMPTZ AS data_interval_start, NULL::TIMESTAMPTZ AS data_interval_end,
           execution_date AS logical_date, coalesce(instances, 0) AS pool_slots,
           if(instances > 0, -1, NULL) AS map_index
    FROM dag_runs
    LEFT JOIN (SELECT dag_id, run_id, count(*) AS instances FROM task_instances GROUP BY ALL) USING (dag_id, run_id)
"""

METADATA_MIGRATION = """
    WITH runs AS (
        SELECT *, CASE WHEN dag_id NOT IN (SELECT dag_id FROM dags) THEN 'orphan'
                       WHEN run_id IS NULL OR run_type IS NULL THEN 'invalid' ELSE 'fit' END AS verdict
        FROM dag_runs
    ), moved_runs AS (
        SELECT DISTINCT dag_id, run_id, true AS moved FROM runs WHERE verdict = 'fit'
    ), counts AS (
        SELECT 'dags' AS table_name, count(*) AS source_rows, count(*) AS target_rows,
               0 AS orphan_rows, 0 AS invalid_rows
        FROM dags
        UNION ALL
        SELECT 'dag_runs', count(*), (SELECT count(*) FROM moved_runs),
               count(*) FILTER (verdict = 'orphan'), count(*) FILTER (verdict = 'invalid')
        FROM runs
        UNION ALL
        SELECT 'task_instances', count(*), count(DISTINCT (dag_id, run_id, task_id)) FILTER (moved),
               count(*) FILTER (moved IS NULL), 0
        FROM task_instances LEFT JOIN moved_runs USING (dag_id, run_id)
    )
    SELECT *, source_rows - target_rows - orphan_rows - invalid_rows AS duplicate_rows,
           source_rows = target_rows AS counts_match
    FROM counts
"""

CASCADE_DELETE = """
    WITH d AS (SELECT dag_id, is_active IS FALSE AS hit FROM dags),
    r AS (
        SELECT *, dag_id IN (SELECT dag_id FROM d WHERE hit) OR execution_date < '2024-02-15 00:00:00+00' AS hit
        FROM dag_runs
    ), i AS (
        SELECT *, dag_id IN (SELECT dag_id FROM d WHERE hit)
                  OR EXISTS (FROM r WHERE r.hit AND r.dag_id = t.dag_id AND r.run_id = t.run_id) AS hit
        FROM task_instances t
    ), e AS (
        SELECT *, EXISTS (FROM i WHERE i.hit AND i.dag_id = t.dag_id AND i.run_id = t.run_id AND i.task_id = t.task_id)
                  AS hit
        FROM task_events t
    ), everything AS (
        SELECT 'dags' AS table_name, dag_id, hit AS deleted, false AS cleared FROM d
        UNION ALL SELECT 'dag_runs', dag_id, hit, false FROM r
        UNION ALL SELECT 'task_instances', dag_id, hit, false FROM i
        UNION ALL SELECT 'task_events', dag_id, false, hit FROM e
    )
    SELECT table_name, dag_id, count(*) FILTER (NOT deleted AND NOT cleared) AS kept_rows,
           count(*) FILTER (deleted) AS deleted_rows, count(*) FILTER (cleared) AS cleared_rows
    FROM everything GROUP BY ALL
"""

KEY_VIOLATIONS = """
    SELECT 'instance_key' AS constraint_name, dag_id, run_id, task_id, NULL::TIMESTAMPTZ AS execution_date,
           count(*) AS row_count
    FROM task_instances GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'run_id_unique', dag_id, run_id, NULL, NULL, count(*) FROM dag_runs GROUP BY ALL HAVING count(run_id) > 1
    UNION ALL
    SELECT 'run_date_unique', dag_id, NULL, NULL, execution_date, count(*) FROM dag_runs GROUP BY ALL
    HAVING count(*) > 1
    UNION ALL
    SELECT 'run_id_not_null', dag_id, NULL, NULL, NULL, count(*) FROM dag_runs WHERE run_id IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'run_type_not_null', dag_id, NULL, NULL, NULL, count(*) FROM dag_runs WHERE run_type IS NULL GROUP BY ALL
"""

FOREIGN_KEY_ORPHANS = """
    SELECT 'event_to_instance' AS constraint_name, dag_id, run_id, task_id, count(*) AS row_count
    FROM task_events ANTI JOIN task_instances USING (dag_id, run_id, task_id)
    WHERE dag_id || run_id || task_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'instance_to_run', dag_id, run_id, NULL, count(*)
    FROM task_instances ANTI JOIN dag_runs USING (dag_id, run_id) GROUP BY ALL
    UNION ALL
    SELECT 'instance_to_dag', dag_id, NULL, NULL, count(*) FROM task_instances ANTI JOIN dags USING (dag_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'run_to_dag', dag_id, NULL, NULL, count(*) FROM dag_runs ANTI JOIN dags USING (dag_id) GROUP BY ALL
"""

_TIMED_SUCCESSES = """
    SELECT DISTINCT * FROM task_instances WHERE state = 'success' AND isfinite(duration) AND start_date IS NOT NULL
"""

BASELINE_COMPARE = f"""
    SELECT dag_id, task_id, count(*) FILTER (early) AS baseline_runs, count(*) FILTER (NOT early) AS current_runs,
           avg(duration) FILTER (early) AS baseline_mean, avg(duration) FILTER (NOT early) AS current_mean,
           round(current_mean - baseline_mean, 9) AS difference,
           round(100 * (current_mean - baseline_mean) / nullif(baseline_mean, 0), 9) AS change_pct,
           change_pct <= 10 AS meets_requirements
    FROM (SELECT *, start_date < '2024-03-01 00:00:00+00' AS early FROM ({_TIMED_SUCCESSES}))
    GROUP BY dag_id, task_id HAVING baseline_runs > 0 AND current_runs > 0
"""

DURATION_TREND_FIT = f"""
    WITH runs AS (
        SELECT *, (epoch_us(start_date) - epoch_us(TIMESTAMP '2024-03-15')) / 86400e6 AS x FROM ({_TIMED_SUCCESSES})
    ), lines AS (
        SELECT dag_id, task_id, count(*) AS train_rows, regr_slope(duration, x) AS b, regr_intercept(duration, x) AS a
        FROM runs WHERE x < 0 GROUP BY ALL HAVING count(DISTINCT floor(x)) >= 5
    )
    SELECT dag_id, task_id, train_rows, count(x) AS test_rows, round(b, 9) AS slope, round(a, 9) AS intercept,
           round(avg(abs(duration - (a + b * x))), 9) AS test_mae
    FROM lines LEFT JOIN (FROM runs WHERE x >= 0) USING (dag_id, task_id) GROUP BY dag_id, task_id, train_rows, a, b
"""

_TASK_GRAPH_CTES = """defined AS (
        SELECT dag_id, place, task.task_id, task.operator, task.upstream
        FROM (SELECT dag_id, unnest(tasks) AS task, generate_subscripts(tasks, 1) AS place FROM dags)
        WHERE task IS NOT NULL
    ), edges AS (
        SELECT DISTINCT * FROM (SELECT dag_id, unnest(upstream) AS source, task_id FROM defined)
        WHERE source IS NOT NULL
    )"""

OPERATOR_SUCCESS_RATE = f"""
    WITH {_TASK_GRAPH_CTES}, operators AS (
        SELECT dag_id, task_id, first(operator ORDER BY place) AS kind FROM defined GROUP BY ALL
    )
    SELECT coalesce(kind, 'unknown') AS operator, (end_date AT TIME ZONE 'UTC')::DATE AS day, count(*) AS finished,
           count(*) FILTER (state = 'success') AS succeeded, count(*) FILTER (try_number > 1) AS retried,
           succeeded / finished AS success_rate, 100 * succeeded >= 99 * finished AS meets_target
    FROM (SELECT DISTINCT * FROM task_instances) LEFT JOIN operators USING (dag_id, task_id)
    WHERE state IN ('success', 'failed') AND end_date IS NOT NULL GROUP BY 1, 2
"""

TASK_GRAPH_CYCLES = f"""
    WITH RECURSIVE {_TASK_GRAPH_CTES}, reach AS (
        SELECT * FROM edges
        UNION
        SELECT r.dag_id, r.source, e.task_id FROM reach r JOIN edges e ON e.dag_id = r.dag_id AND e.source = r.task_id
    )
    SELECT a.dag_id, a.source AS task_id, min(a.task_id) AS cycle_id, count(*) AS cycle_size
    FROM reach a JOIN reach b ON a.dag_id = b.dag_id AND a.source = b.task_id AND a.task_id = b.source
    GROUP BY a.dag_id, a.source
"""

FAILURE_ROOT_CAUSES = f"""
    WITH RECURSIVE {_TASK_GRAPH_CTES}, stopped AS (
        SELECT dag_id, run_id, task_id, bool_or(state = 'failed') AS failed,
               count(*) OVER (PARTITION BY dag_id, run_id) AS most_hops
        FROM task_instances WHERE state IN ('failed', 'upstream_failed') GROUP BY dag_id, run_id, task_id
    ), paths AS (
        SELECT dag_id, run_id, task_id, task_id AS root_task_id, 0 AS hops FROM stopped WHERE failed
        UNION
        SELECT p.dag_id, p.run_id, s.task_id, root_task_id, hops + 1
        FROM paths p JOIN edges e ON e.dag_id = p.dag_id AND e.source = p.task_id
        JOIN stopped s ON s.dag_id = p.dag_id AND s.run_id = p.run_id AND s.task_id = e.task_id
        WHERE NOT s.failed AND hops < most_hops
    )
    SELECT dag_id, run_id, task_id, root_task_id, min(hops) AS hops FROM paths WHERE hops > 0 GROUP BY ALL
"""

TASK_DEFINITION_CHECKS = f"""
    WITH {_TASK_GRAPH_CTES}
    SELECT dag_id, task_id, 'bad_character' AS finding, unnest(regexp_extract_all(task_id, '[ &?!.,:;]')) AS detail
    FROM defined
    UNION SELECT dag_id, task_id, 'missing_id', NULL FROM defined WHERE coalesce(task_id, '') = ''
    UNION SELECT dag_id, task_id, 'leading_underscore', NULL FROM defined WHERE starts_with(task_id, '_')
    UNION SELECT dag_id, task_id, 'too_long', NULL FROM defined WHERE length(task_id) > 250
    UNION SELECT dag_id, task_id, 'repeated_id', NULL FROM defined GROUP BY ALL HAVING count(task_id) > 1
    UNION
    SELECT dag_id, task_id, 'unknown_upstream', source FROM edges e
    WHERE NOT EXISTS (FROM defined d WHERE d.dag_id = e.dag_id AND d.task_id = e.source)
"""

_ISSUES = """
    SELECT dag_id, issue.* FROM (SELECT dag_id, unnest(issues) AS issue FROM dags)
    WHERE issue.severity IN ('errors', 'warnings', 'info')
"""

VALIDATION_SUMMARY = f"""
    WITH found AS ({_ISSUES}), scoped AS (
        SELECT if(component IS NULL, 'unknown', split_part(component, '.', 1)) AS category, dag_id, severity FROM found
        UNION ALL
        SELECT NULL, dag_id, severity FROM dags LEFT JOIN found USING (dag_id)
    ), counts AS (
        SELECT category, count(*) FILTER (severity = 'errors') AS errors,
               count(*) FILTER (severity = 'warnings') AS warnings, count(*) FILTER (severity = 'info') AS infos,
               count(DISTINCT dag_id) AS workflows, count(DISTINCT dag_id) FILTER (severity = 'errors') AS failed
        FROM scoped GROUP BY category
    )
    SELECT * EXCLUDE (failed), workflows - failed AS passed, failed, 100 * passed / workflows AS pass_pct FROM counts
"""

TOP_ISSUES = f"""
    SELECT row_number() OVER (ORDER BY occurrences DESC, issue)::INT AS issue_rank, issue, occurrences
    FROM (SELECT severity || ': ' || message AS issue, count(*) AS occurrences FROM ({_ISSUES})
          WHERE message <> '' GROUP BY ALL)
    QUALIFY issue_rank <= 10
"""

TASK_STABILITY = f"""
    WITH {_TASK_GRAPH_CTES}, operators AS (
        SELECT dag_id, task_id, first(operator ORDER BY place) AS kind FROM defined GROUP BY ALL
    ), tasks AS (
        SELECT dag_id, task_id, count(*) AS finished, avg(if(try_number > 1, try_number - 1, 0)) AS mean_retries,
               if(mean_retries >= 3, 'red', NULL) AS retry_band,
               var_samp(duration) FILTER (state = 'success' AND isfinite(duration)) AS duration_variance,
               coalesce(any_value(kind), 'unknown') AS operator
        FROM (SELECT DISTINCT * FROM task_instances) LEFT JOIN operators USING (dag_id, task_id)
        WHERE state IN ('success', 'failed') AND end_date IS NOT NULL GROUP BY 1, 2
    )
    SELECT *, avg(duration_variance) OVER (PARTITION BY operator) AS operator_variance FROM tasks
"""

TASK_SUCCESS_RATE = """
    WITH tasks AS (
        SELECT *, (end_date AT TIME ZONE 'UTC')::DATE AS ended FROM task_instances WHERE state IN ('success', 'failed')
        QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY end_date DESC NULLS LAST, state) = 1
    )
    SELECT scope, if(scope = 'workflow', tasks.dag_id, NULL) AS dag_id, period, if(period = 'day', ended, NULL) AS day,
           count(*) AS finished, count(*) FILTER (state = 'success') AS succeeded,
           100 * succeeded / finished AS success_pct,
           CASE WHEN 100 * succeeded >= 99 * finished THEN 'green' WHEN 100 * succeeded >= 95 * finished THEN 'yellow'
                ELSE 'red' END AS band
    FROM tasks, (VALUES ('overall'), ('workflow')) AS scopes (scope), (VALUES ('day'), ('all')) AS periods (period)
    GROUP BY 1, 2, 3, 4
"""

RUN_CRITICAL_PATH = f"""
    WITH RECURSIVE {_TASK_GRAPH_CTES}, timed AS MATERIALIZED (
        SELECT dag_id, run_id, task_id,
               coalesce(max(duration) FILTER (isfinite(duration) AND duration >= 0), 0) AS taken
        FROM (SELECT DISTINCT dag_id, run_id FROM task_instances)
        JOIN (SELECT DISTINCT dag_id, task_id FROM defined WHERE task_id IS NOT NULL) USING (dag_id)
        LEFT JOIN task_instances USING (dag_id, run_id, task_id)
        WHERE dag_id NOT IN (SELECT dag_id FROM ({TASK_GRAPH_CYCLES})) GROUP BY ALL
    ), ending AS (
        SELECT dag_id, run_id, task_id, taken AS weight FROM timed
        UNION ALL
        SELECT t.dag_id, t.run_id, t.task_id, max(weight + taken)
        FROM ending p JOIN edges e ON e.dag_id = p.dag_id AND e.source = p.task_id
        JOIN timed t ON t.dag_id = p.dag_id AND t.run_id = p.run_id AND t.task_id = e.task_id GROUP BY ALL
    ), onward AS (
        SELECT dag_id, run_id, task_id, taken AS weight FROM timed
        UNION ALL
        SELECT t.dag_id, t.run_id, t.task_id, max(weight + taken)
        FROM onward p JOIN edges e ON e.dag_id = p.dag_id AND e.task_id = p.task_id
        JOIN timed t ON t.dag_id = p.dag_id AND t.run_id = p.run_id AND t.task_id = e.source GROUP BY ALL
    ), heaviest AS (
        SELECT *, max(head) OVER (PARTITION BY dag_id, run_id) AS longest
        FROM timed
        JOIN (SELECT * EXCLUDE (weight), max(weight) AS head FROM ending GROUP BY ALL) USING (dag_id, run_id, task_id)
        JOIN (SELECT * EXCLUDE (weight), max(weight) AS tail FROM onward GROUP BY ALL) USING (dag_id, run_id, task_id)
    )
    SELECT dag_id, run_id, task_id, taken AS duration, round(head, 6) AS earliest_finish,
           round(longest, 6) AS run_length, round(longest - (head + tail - taken), 6) AS slack, slack = 0 AS critical
    FROM heaviest
"""

_DEDUPLICATED_INSTANCES = """
    SELECT *, (state IN ('success', 'failed', 'upstream_failed', 'skipped')) IS TRUE AS is_final FROM task_instances
    QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY is_final DESC, end_date DESC,
                               start_date DESC, queued_dttm DESC, state DESC, pool DESC) = 1
"""

STATE_DISTRIBUTION = f"""
    WITH runs AS (
        SELECT *, (execution_date AT TIME ZONE 'UTC')::DATE AS day FROM dag_runs
        QUALIFY run_id IS NULL OR id = max(id) OVER (PARTITION BY dag_id, run_id)
    ), everything AS (
        SELECT 'run' AS level, day, state FROM runs
        UNION ALL
        SELECT 'task', day, tasks.state FROM ({_DEDUPLICATED_INSTANCES}) AS tasks LEFT JOIN runs USING (dag_id, run_id)
    )
    SELECT *, count(*) AS in_state, 100 * count(*) / sum(count(*)) OVER (PARTITION BY level, day) AS share_pct
    FROM everything GROUP BY level, day, state
"""

POOL_LOAD = f"""
    WITH stays AS (
        SELECT coalesce(pool, 'default_pool') AS pool, unnest(['queued', 'running']) AS phase,
               epoch_us(unnest([queued_dttm, start_date])) AS since,
               epoch_us(unnest([coalesce(start_date, ended), ended])) AS until
        FROM (SELECT *, coalesce(end_date, if(is_final, NULL, TIMESTAMPTZ '2024-04-08 00:00:00+00')) AS ended
              FROM ({_DEDUPLICATED_INSTANCES}))
    ), clipped AS (
        SELECT pool, phase, hour, greatest(since, hour * 3600000000) AS a, least(until, (hour + 1) * 3600000000) AS b
        FROM (SELECT *, unnest(generate_series(since // 3600000000, (until - 1) // 3600000000)) AS hour
              FROM stays WHERE since < until)
    ), levels AS (
        SELECT *, sum(move) OVER (PARTITION BY pool, phase, hour ORDER BY moment) AS level
        FROM (SELECT *, unnest([a, b]) AS moment, unnest([1, -1]) AS move FROM clipped)
    )
    SELECT pool, phase, to_timestamp(hour * 3600) AS window_start, sum(b - a) / 2 / 3600e6 AS mean_tasks,
           max(level)::BIGINT AS peak_tasks
    FROM levels GROUP BY ALL
"""

POOL_SATURATION = f"""
    SELECT *, 100 * mean_running / nullif(slots, 0) AS used_pct, peak_running >= slots AS saturated
    FROM (
        SELECT pool, window_start, max(if(phase = 'running', mean_tasks, 0)) AS mean_running,
               max(if(phase = 'running', peak_tasks, 0)) AS peak_running,
               max(if(phase = 'queued', mean_tasks, 0)) AS mean_queued,
               max(if(phase = 'queued', peak_tasks, 0)) AS peak_queued
        FROM ({POOL_LOAD}) GROUP BY ALL
    )
    LEFT JOIN (SELECT pool, slots FROM pools QUALIFY entry_id = max(entry_id) OVER (PARTITION BY pool) AND slots >= 0)
    USING (pool)
"""

# A cron field is stated more loosely here than it is checked; the exact ranges have tests of their own.
_WORKFLOW_ERRORS = f"""
    WITH {_TASK_GRAPH_CTES}, findings AS ({TASK_DEFINITION_CHECKS}), cycles AS ({TASK_GRAPH_CYCLES})
    SELECT dag_id,
           regexp_full_match(schedule_interval,
               '@(once|hourly|daily|weekly|monthly|quarterly|yearly|annually)|[-0-9*/,]+( [-0-9*/,]+){{4}}')
           IS NOT FALSE AS schedule_valid,
           (list_count(tags) > 0) IS TRUE AS has_tags,
           (SELECT count(*) FROM defined t WHERE t.dag_id = d.dag_id AND coalesce(task_id, '') = '') AS missing_ids,
           (SELECT count(DISTINCT task_id) FROM defined t WHERE t.dag_id = d.dag_id) AS task_count,
           (SELECT count(DISTINCT task_id) FROM defined t WHERE t.dag_id = d.dag_id AND NOT EXISTS (
               FROM edges e WHERE e.dag_id = t.dag_id AND t.task_id IN (e.source, e.task_id))) AS isolated_tasks,
           (SELECT count(*) FROM findings f WHERE f.dag_id = d.dag_id AND finding = 'repeated_id') AS repeated_ids,
           (SELECT count(*) FROM findings f WHERE f.dag_id = d.dag_id AND finding = 'unknown_upstream')
           AS unknown_upstreams,
           (SELECT count(*) FROM cycles c WHERE c.dag_id = d.dag_id) AS tasks_on_cycles
    FROM dags d
"""

WORKFLOW_INTEGRITY = f"""
    SELECT *, schedule_valid AND missing_ids + repeated_ids + unknown_upstreams + tasks_on_cycles = 0 AS sound
    FROM ({_WORKFLOW_ERRORS})
"""
