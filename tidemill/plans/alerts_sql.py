"""DuckDB reference queries for :mod:`tidemill.plans.alerts`, evaluating every tick and window explicitly."""

from tidemill.plans.metrics_sql import SAMPLES_CTE, SERIES, aligned_series_sql

_CRITICAL_WORKFLOWS = (
    "metric = 'dag_failed_count' AND dag_id IN ('etl_main', 'data_sync', 'reports_gen')"
)
_CRITICAL_TASKS = "metric = 'task_duration_seconds' AND task_id IN ('extract', 'process', 'load_data')"


def _series_predicate(selector: str) -> str:
    """Expand a bare metric name to a predicate matching all its series; return other predicates unchanged."""
    return selector if " " in selector else f"metric = '{selector}'"


def _union_query(columns: str, *subqueries: str) -> str:
    return f"WITH {SAMPLES_CTE} SELECT {columns} FROM ({' UNION ALL BY NAME '.join(f'({query})' for query in subqueries)})"


def _condition_query(
    name: str,
    selector: str,
    window: int,
    agg_expr: str,
    comparison: str,
    hold: int,
    by: str = "",
    min_groups: int = 1,
) -> str:
    return f"""
    SELECT deployment, '{name}' AS condition_name, window_start, count(*) AS firing_groups
    FROM (
        SELECT * FROM (
            SELECT deployment{by}, window_start FROM {aligned_series_sql(window)} WHERE {_series_predicate(selector)}
            GROUP BY ALL HAVING round({agg_expr}, 9) {comparison})
        QUALIFY count(*) OVER (PARTITION BY deployment{by} ORDER BY epoch(window_start)
                               RANGE {-(-hold // window) * window} PRECEDING) > {-(-hold // window)}
    ) GROUP BY ALL HAVING count(*) >= {min_groups}"""


HEALTH_POLICY = _union_query(
    "*",
    _condition_query(
        "environment_healthy", "environment_healthy", 60, "min(mean)", "< 1", 60
    ),
    _condition_query(
        "webserver_health", "webserver_health", 60, "min(mean)", "< 1", 180
    ),
    _condition_query("database_health", "database_health", 60, "min(mean)", "< 1", 120),
    _condition_query(
        "scheduler_heartbeat", "scheduler_heartbeat", 60, "sum(rate)", "< 1", 300
    ),
    _condition_query("pod_evictions", "pod_evictions", 300, "sum(rate)", "> 0", 0),
    _condition_query(
        "cpu_utilization",
        "cpu_utilization",
        300,
        "avg(p95)",
        "> 0.8",
        600,
        ", component",
        3,
    ),
    _condition_query(
        "memory_utilization",
        "memory_utilization",
        300,
        "avg(p95)",
        "> 0.85",
        600,
        ", component",
        3,
    ),
)

WORKFLOW_FAILURE_POLICY = _union_query(
    "*",
    _condition_query(
        "critical_failure", _CRITICAL_WORKFLOWS, 60, "sum(delta)", "> 0", 0, ", dag_id"
    ),
    _condition_query(
        "high_failure_rate", "dag_failed_count", 3600, "sum(delta)", "> 3", 300
    ),
    _condition_query(
        "repeated_failures",
        "dag_failed_count",
        86400,
        "sum(delta)",
        "> 2",
        600,
        ", dag_id",
    ),
    _condition_query(
        "schedule_delay", "dag_delay_seconds", 300, "avg(p95)", "> 900", 300, ", dag_id"
    ),
)

TASK_DURATION_POLICY = _union_query(
    "*",
    _condition_query(
        "critical_duration",
        _CRITICAL_TASKS,
        300,
        "avg(p95)",
        "> 900",
        300,
        ", dag_id, task_id",
    ),
    _condition_query(
        "standard_duration",
        "task_duration_seconds",
        300,
        "avg(p95)",
        "> 600",
        300,
        ", dag_id, task_id",
    ),
    _condition_query(
        "duration_trend",
        "task_duration_seconds",
        3600,
        "avg(moved)",
        "> 300",
        3600,
        ", dag_id, task_id",
        3,
    ),
    _condition_query(
        "queue_time",
        "task_queued_seconds",
        300,
        "avg(p95)",
        "> 300",
        300,
        ", dag_id, task_id",
    ),
)

_CHANNELS = """unnest(CASE environment WHEN 'dev' THEN ['email', 'chat_dev'] WHEN 'qa' THEN ['email', 'chat_qa']
                       WHEN 'prod' THEN ['email', 'chat_prod', 'pager'] ELSE ['email', 'chat', 'pager'] END)"""

POLICY_OUTBOX = f"""
    WITH RECURSIVE fired AS (
        SELECT 'health_policy' AS policy, * FROM ({HEALTH_POLICY})
        UNION ALL SELECT 'workflow_failure_policy', * FROM ({WORKFLOW_FAILURE_POLICY})
        UNION ALL SELECT 'task_duration_policy', * FROM ({TASK_DURATION_POLICY})
    ), tiers AS (
        SELECT deployment, first(environment ORDER BY ts, environment) AS environment FROM metric_samples GROUP BY 1
    ), holds AS MATERIALIZED (
        SELECT policy, deployment, environment, count(*) AS firings, window_start + to_seconds(CASE
                   WHEN regexp_matches(condition_name, 'health|heartbeat|critical_failure') THEN 60
                   WHEN condition_name IN ('high_failure_rate', 'duration_trend') THEN 3600
                   WHEN condition_name = 'repeated_failures' THEN 86400 ELSE 300 END) AS event_at
        FROM fired JOIN tiers USING (deployment) GROUP BY ALL
    ), chained AS (
        SELECT *, max(opening) OVER (PARTITION BY policy, deployment ORDER BY event_at) AS opened_at
        FROM (SELECT *, if(event_at <= lag(event_at) OVER (PARTITION BY policy, deployment ORDER BY event_at)
                                       + INTERVAL 24 HOUR, NULL, event_at) AS opening FROM holds)
    ), kept AS (
        SELECT policy, deployment, min(event_at) AS event_at FROM holds GROUP BY ALL
        UNION ALL
        SELECT policy, deployment, min(h.event_at) FROM kept k JOIN holds h USING (policy, deployment)
        WHERE h.event_at >= k.event_at + INTERVAL 1 HOUR GROUP BY ALL
    )
    SELECT 'hold' AS kind, policy, deployment, event_at, NULL AS channel, environment, firings, NULL AS closed_at,
           NULL AS severity
    FROM holds
    UNION ALL
    SELECT 'incident', policy, deployment, opened_at, NULL, environment, sum(firings)::BIGINT,
           max(event_at) + INTERVAL 24 HOUR, NULL
    FROM chained GROUP BY policy, deployment, opened_at, environment
    UNION ALL
    SELECT 'notification', policy, deployment, event_at, {_CHANNELS}, environment, firings, NULL,
           if(environment IN ('dev', 'qa'), 'WARNING', 'CRITICAL')
    FROM holds SEMI JOIN kept USING (policy, deployment, event_at)
"""

_LATEST = "arg_max(value, micros)"


def _breaching_ticks_query(
    selector: str,
    agg_expr: str,
    comparison: str,
    seconds: int = 300,
    by: str = SERIES,
    across: str = "sum",
) -> str:
    group_agg_expr = "sum(reading)" if across == "sum" else "round(avg(reading), 9)"
    return f"""
    WITH seen AS (
        SELECT *, unnest(generate_series(micros // 15000000 * 15, micros // 1000000 + {seconds}, 15)) AS second
        FROM samples WHERE {_series_predicate(selector)}
    ), readings AS (
        SELECT {SERIES}, second, {agg_expr} AS reading FROM seen
        WHERE micros <= second * 1000000 AND micros > (second - {seconds}) * 1000000 GROUP BY ALL
    ), breaching AS (
        SELECT {by}, second, {group_agg_expr} AS value,
               second - 15 * row_number() OVER (PARTITION BY {by} ORDER BY second) AS run
        FROM readings GROUP BY {by}, second HAVING {group_agg_expr} {comparison}
    )
    SELECT *, min(second) OVER (PARTITION BY {by}, run) AS since FROM breaching"""


def _rule_query(
    name: str,
    severity: str,
    hold: int,
    selector: str,
    agg_expr: str,
    comparison: str,
    **options,
) -> str:
    return f"""
    SELECT '{name}' AS rule_name, {options.get("by", SERIES)}, '{severity}' AS severity,
           to_timestamp(since) AS pending_at, to_timestamp(since + {hold}) AS firing_at,
           to_timestamp(max(second)) AS last_at, max(value) AS peak_value
    FROM ({_breaching_ticks_query(selector, agg_expr, comparison, **options)}) GROUP BY ALL HAVING max(second - since) >= {hold}"""


_ALERT_TIME_COLUMNS = "pending_at, firing_at, last_at"

HEALTH_RULES = _union_query(
    f"{SERIES}, severity, {_ALERT_TIME_COLUMNS}",
    _rule_query("environment", "critical", 60, "environment_healthy", _LATEST, "< 1"),
    _rule_query("webserver", "critical", 180, "webserver_health", _LATEST, "< 1"),
    _rule_query("database", "critical", 120, "database_health", _LATEST, "< 1"),
    _rule_query(
        "scheduler", "critical", 300, "scheduler_heartbeat", "sum(step) / 300", "< 1"
    ),
    _rule_query(
        "evictions", "warning", 0, "pod_evictions", "sum(step)", "> 0", seconds=600
    ),
)

PERFORMANCE_RULES = _union_query(
    f"rule_name, {SERIES}, severity, {_ALERT_TIME_COLUMNS}",
    _rule_query(
        "slow_parsing",
        "warning",
        300,
        "dag_parse_seconds",
        "round(avg(value), 9)",
        "> 30",
    ),
    _rule_query(
        "critical_task_duration", "critical", 300, _CRITICAL_TASKS, _LATEST, "> 900"
    ),
    _rule_query(
        "task_duration", "warning", 300, "task_duration_seconds", _LATEST, "> 600"
    ),
    _rule_query("queue_time", "warning", 300, "task_queued_seconds", _LATEST, "> 300"),
)

# Zero increments cannot push a sum above a positive threshold, so filter them out to keep the 24-hour lookback cheap.
_FAILURES = "metric = 'dag_failed_count' AND step <> 0"

WORKFLOW_RULES = _union_query(
    f"rule_name, {SERIES}, {_ALERT_TIME_COLUMNS}",
    _rule_query(
        "critical_failure", "critical", 0, _CRITICAL_WORKFLOWS, "sum(step)", "> 0"
    ),
    _rule_query(
        "high_failure_rate",
        "warning",
        300,
        _FAILURES,
        "sum(step)",
        "> 3",
        seconds=3600,
        by="deployment",
    ),
    _rule_query(
        "repeated_failures",
        "warning",
        600,
        _FAILURES,
        "sum(step)",
        "> 2",
        seconds=86400,
        by="deployment, dag_id",
    ),
    _rule_query(
        "schedule_delay", "warning", 300, "dag_delay_seconds", _LATEST, "> 900"
    ),
)

_PER_COMPONENT = {"by": "metric, deployment, component", "across": "avg"}

RESOURCE_RULES = _union_query(
    f"metric, deployment, component, {_ALERT_TIME_COLUMNS}, peak_value",
    _rule_query(
        "cpu", "warning", 600, "cpu_utilization", _LATEST, "> 0.8", **_PER_COMPONENT
    ),
    _rule_query(
        "memory",
        "warning",
        600,
        "memory_utilization",
        _LATEST,
        "> 0.85",
        **_PER_COMPONENT,
    ),
    _rule_query(
        "disk", "warning", 600, "disk_utilization", _LATEST, "> 0.9", **_PER_COMPONENT
    ),
)

ENVIRONMENT_RULES = f"""
    WITH {SAMPLES_CTE}
    SELECT {SERIES}, to_timestamp(second) AS tick, to_timestamp(since) AS pending_at,
           if(second - since >= hold, 'firing', 'pending') AS state, severity
    FROM ({_breaching_ticks_query("environment_healthy", _LATEST, "< 1")})
    JOIN (VALUES ('prod', 60, 'critical'), ('qa', 300, 'warning'), ('dev', 600, 'info'))
         AS tiers (environment, hold, severity) USING (environment)
"""

TASK_ALERT_RECORDS = """
    SELECT DISTINCT event_id, environment, coalesce(dag_id, 'unknown_dag') AS dag_id,
           coalesce(task_id, 'unknown_task') AS task_id, event_time,
           CASE event_type WHEN 'failure' THEN 'ERROR' WHEN 'success' THEN 'INFO' ELSE 'WARNING' END AS level,
           CASE event_type WHEN 'failure' THEN 2 WHEN 'success' THEN 0 ELSE 1 END AS level_rank,
           if(length(error_text) > 2000, error_text[:2000] || '...[truncated]', coalesce(error_text, '')) AS error_text
    FROM task_events e
    WHERE event_type IN ('failure', 'retry', 'sla_miss')
       OR event_type = 'success' AND e.dag_id IN (SELECT dag_id FROM dags WHERE success_alerts)
"""

NOTIFICATION_OUTBOX = f"""
    WITH RECURSIVE failures AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY environment, dag_id) AS source,
               row_number() OVER (PARTITION BY environment, dag_id ORDER BY event_time, event_id) AS place
        FROM (SELECT DISTINCT event_id, environment, dag_id, event_time FROM task_events WHERE event_type = 'failure')
    ), walk AS (
        SELECT source, place, event_id AS kept_id, event_time AS kept_at FROM failures WHERE place = 1
        UNION ALL
        SELECT f.source, f.place, if(event_time >= kept_at + INTERVAL 1 HOUR, event_id, kept_id),
               if(event_time >= kept_at + INTERVAL 1 HOUR, event_time, kept_at)
        FROM walk w JOIN failures f ON f.source = w.source AND f.place = w.place + 1
    )
    SELECT event_id, {_CHANNELS} AS channel,
           environment, dag_id, event_time, if(environment IN ('dev', 'qa'), 'WARNING', 'CRITICAL') AS severity,
           suppressed
    FROM failures JOIN (SELECT kept_id AS event_id, count(*) - 1 AS suppressed FROM walk GROUP BY ALL) USING (event_id)
"""


def sessionize_query(events_query: str, keys: str, gap: str) -> str:
    """Build a query that adds a session number to each row of ``events_query``, partitioned by ``keys``."""
    return f"""
        SELECT *, sum(opens::INT) OVER (PARTITION BY {keys} ORDER BY event_time) AS session
        FROM (SELECT *, (event_time <= lag(event_time) OVER (PARTITION BY {keys} ORDER BY event_time) + INTERVAL {gap})
                        IS NOT TRUE AS opens
              FROM ({events_query}))"""


_WORKFLOW_FAILURES = "SELECT DISTINCT * FROM task_events WHERE event_type = 'failure' AND dag_id IS NOT NULL"

INCIDENT_SESSIONS = f"""
    SELECT *, (SELECT min(end_date) FROM dag_runs r
               WHERE r.dag_id = i.dag_id AND state = 'success' AND end_date > last_failure_at) AS recovered_at
    FROM (
        SELECT dag_id, min(event_time) AS opened_at, max(event_time) AS last_failure_at,
               max(event_time) + INTERVAL 24 HOUR AS closed_at, count(*) AS failures,
               count(DISTINCT task_id) AS failed_tasks
        FROM ({sessionize_query(_WORKFLOW_FAILURES, "dag_id", "24 HOUR")}) GROUP BY dag_id, session
    ) i
"""
