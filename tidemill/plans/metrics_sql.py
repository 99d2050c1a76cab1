"""DuckDB reference queries for :mod:`tidemill.plans.metrics`, written for readability rather than performance."""

SERIES = "metric, deployment, environment, instance, component, dag_id, task_id"

# Deduplicated finite samples, with a series ID, epoch microseconds, the difference from the previous sample
# (`change`) and the reset-adjusted counter increase (`step`).
SAMPLES_CTE = f"""samples AS (
        SELECT *, epoch_us(ts) AS micros, dense_rank() OVER (ORDER BY {SERIES}) AS series,
               coalesce(value - lag(value) OVER (PARTITION BY {SERIES} ORDER BY ts), 0) AS change,
               if(change < 0, value, change) AS step
        FROM (SELECT {SERIES}, ts, max(value) AS value FROM metric_samples WHERE isfinite(value) GROUP BY ALL)
    )"""

_COUNTER_FILTER = "(metric IN ('scheduler_heartbeat', 'pod_evictions') OR ends_with(metric, '_count'))"


def aligned_series_sql(seconds: int) -> str:
    """Build a subquery that applies every aligner to each series in tumbling windows of ``seconds``."""
    return f"""(
        SELECT {SERIES}, to_timestamp(micros // {seconds}000000 * {seconds}) AS window_start, count(*) AS n,
               avg(value) AS mean, sum(value) AS total, quantile_cont(value, 0.95) AS p95, sum(step) AS delta,
               sum(step) / {seconds} AS rate, sum(change) AS moved, count(*) FILTER (change < 0) AS resets
        FROM samples GROUP BY ALL)"""


ALIGN_GAUGES = f"""
    WITH {SAMPLES_CTE}
    SELECT {SERIES}, window_start, n AS samples, mean AS mean_value, total AS sum_value, p95 AS p95_value
    FROM {aligned_series_sql(300)} WHERE regexp_full_match(metric, '.*_(healthy|health|utilization|seconds)')
"""

ALIGN_COUNTERS = f"""
    WITH {SAMPLES_CTE}
    SELECT {SERIES}, window_start, delta, rate, resets FROM {aligned_series_sql(300)} WHERE {_COUNTER_FILTER}
"""


def _trailing_window_sql(seconds: int) -> str:
    return f"(PARTITION BY series ORDER BY micros RANGE {seconds * 1_000_000 - 1} PRECEDING)"


TRAILING_AVERAGE = f"""
    WITH {SAMPLES_CTE}
    SELECT {SERIES}, ts, count(*) OVER {_trailing_window_sql(300)} AS samples, avg(value) OVER {_trailing_window_sql(300)} AS average
    FROM samples WHERE ends_with(metric, '_seconds') OR ends_with(metric, '_utilization')
"""

TRAILING_INCREASE = f"""
    WITH {SAMPLES_CTE}
    SELECT {SERIES}, ts, sum(step) OVER {_trailing_window_sql(300)} AS increase_5m, sum(step) OVER {_trailing_window_sql(3600)} AS increase_1h,
           sum(step) OVER {_trailing_window_sql(86400)} AS increase_24h, increase_5m / 300 AS rate_5m
    FROM samples WHERE {_COUNTER_FILTER}
"""

OVERVIEW_DASHBOARD = f"""
    WITH {SAMPLES_CTE}, panels AS (
        SELECT metric AS panel, deployment, if(ends_with(metric, '_utilization'), component, NULL) AS component,
               window_start,
               CASE metric WHEN 'environment_healthy' THEN min(mean) WHEN 'dag_parse_seconds' THEN avg(p95)
                    WHEN 'scheduler_heartbeat' THEN avg(rate) ELSE avg(mean) END AS value
        FROM {aligned_series_sql(300)}
        WHERE metric IN ('environment_healthy', 'dag_parse_seconds', 'scheduler_heartbeat', 'cpu_utilization',
                         'memory_utilization')
        GROUP BY 1, 2, 3, 4
    )
    SELECT *, CASE WHEN panel = 'environment_healthy' THEN if(round(value, 9) < 1, 'red', 'green')
                   WHEN round(value, 9) >= CASE panel WHEN 'dag_parse_seconds' THEN 30 WHEN 'cpu_utilization' THEN 0.8
                                                      WHEN 'memory_utilization' THEN 0.85 END THEN 'red' END AS band
    FROM panels
"""

WORKFLOW_DASHBOARD = f"""
    WITH {SAMPLES_CTE}
    SELECT dag_id, window_start, avg(p95) FILTER (metric = 'dag_duration_seconds') AS duration_p95,
           avg(p95) FILTER (metric = 'dag_delay_seconds') AS delay_p95,
           sum(rate) FILTER (metric = 'dag_run_count') AS run_rate,
           sum(rate) FILTER (metric = 'dag_failed_count') AS failure_rate,
           if(round(delay_p95, 9) >= 300, 'red', NULL) AS delay_band
    FROM {aligned_series_sql(3600)}
    WHERE metric IN ('dag_duration_seconds', 'dag_delay_seconds', 'dag_run_count', 'dag_failed_count') GROUP BY 1, 2
"""

TASK_DASHBOARD = f"""
    WITH {SAMPLES_CTE}
    SELECT dag_id, task_id, window_start, avg(p95) FILTER (metric = 'task_duration_seconds') AS duration_p95,
           avg(p95) FILTER (metric = 'task_queued_seconds') AS queue_p95,
           sum(rate) FILTER (metric = 'task_failed_count') AS failure_rate,
           CASE WHEN round(duration_p95, 9) >= 900 THEN 'red' WHEN round(duration_p95, 9) >= 600 THEN 'yellow' END
           AS duration_band, if(round(queue_p95, 9) >= 300, 'red', NULL) AS queue_band
    FROM {aligned_series_sql(300)} WHERE metric IN ('task_duration_seconds', 'task_queued_seconds', 'task_failed_count')
    GROUP BY 1, 2, 3
"""

SUCCESS_RATE_BANDS = f"""
    WITH {SAMPLES_CTE}
    SELECT scope, subject, window_start, sum(delta) FILTER (metric = 'dag_run_count') AS runs,
           sum(delta) FILTER (metric = 'dag_succeeded_count') AS succeeded,
           100 * succeeded / nullif(runs, 0) AS success_pct,
           CASE WHEN round(success_pct, 9) >= 99 THEN 'green' WHEN round(success_pct, 9) >= 95 THEN 'yellow'
                WHEN success_pct IS NOT NULL THEN 'red' END AS band
    FROM (SELECT *, unnest(['deployment', 'workflow']) AS scope, unnest([deployment, dag_id]) AS subject
          FROM {aligned_series_sql(3600)})
    GROUP BY 1, 2, 3 HAVING runs IS NOT NULL
"""


def _top_slow_sql(metric: str, keys: str, top_n: int, rank_column: str) -> str:
    return f"""
    WITH {SAMPLES_CTE}, curves AS (
        SELECT window_start, {keys}, avg(p95) AS value, round(max(avg(p95)) OVER (PARTITION BY {keys}), 6) AS peak_value
        FROM {aligned_series_sql(300)} WHERE metric = '{metric}' GROUP BY window_start, {keys}
    )
    SELECT dense_rank() OVER (ORDER BY peak_value DESC, {keys})::INT AS {rank_column}, * FROM curves QUALIFY {rank_column} <= {top_n}
    """


def _top_failing_sql(metric: str, keys: str, top_n: int, rank_column: str) -> str:
    return f"""
    WITH {SAMPLES_CTE}, windows AS (
        SELECT {keys}, window_start, sum(delta) AS failed FROM {aligned_series_sql(300)} WHERE metric = '{metric}' GROUP BY ALL
    ), peaks AS (
        SELECT {keys}, max(failed) / 300 AS peak_rate,
               first(window_start ORDER BY failed DESC, window_start) AS peak_window, sum(failed) AS failures
        FROM windows GROUP BY {keys}
    )
    SELECT row_number() OVER (ORDER BY peak_rate DESC, {keys})::INT AS {rank_column}, * FROM peaks QUALIFY {rank_column} <= {top_n}
    """


TOP_SLOW_TASKS = _top_slow_sql(
    "task_duration_seconds", "dag_id, task_id", 10, "task_rank"
)
TOP_SLOW_WORKFLOWS = _top_slow_sql("dag_duration_seconds", "dag_id", 10, "dag_rank")
TOP_FAILING_WORKFLOWS = _top_failing_sql("dag_failed_count", "dag_id", 5, "dag_rank")
TOP_FAILING_TASKS = _top_failing_sql(
    "task_failed_count", "dag_id, task_id", 10, "task_rank"
)

AVAILABILITY_DASHBOARD = f"""
    WITH {SAMPLES_CTE}
    SELECT split_part(metric, '_', 1) || '_uptime' AS panel, deployment, NULL::VARCHAR AS component, window_start,
           avg(mean) AS value,
           CASE WHEN round(value, 9) >= 0.999 THEN 'green' WHEN round(value, 9) >= 0.99 THEN 'yellow' ELSE 'red' END
           AS band
    FROM {aligned_series_sql(86400)} WHERE metric IN ('environment_healthy', 'webserver_health', 'database_health')
    GROUP BY 1, 2, 4
    UNION ALL
    SELECT 'pods', deployment, component, window_start, count(DISTINCT instance), NULL
    FROM {aligned_series_sql(300)} WHERE metric = 'cpu_utilization' GROUP BY 2, 3, 4
"""

UPTIME_30_DAYS = f"""
    WITH {SAMPLES_CTE}, ranged AS (
        SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS sampled, sampled + later::INT AS day
        FROM samples, range(30) AS ranges (later) WHERE metric = 'environment_healthy'
    ), means AS (
        SELECT deployment, day, avg(value) AS mean FROM ranged GROUP BY deployment, day, series
    ), observed AS (
        SELECT deployment, day, count(DISTINCT sampled)::INT AS days_observed FROM ranged GROUP BY ALL
    )
    SELECT deployment, day, count(*) AS series_count, days_observed, 100 * avg(mean) AS uptime_pct,
           CASE WHEN round(uptime_pct, 9) >= 99.9 THEN 'green' WHEN round(uptime_pct, 9) >= 99 THEN 'yellow'
                ELSE 'red' END AS band
    FROM means JOIN observed USING (deployment, day) GROUP BY deployment, day, days_observed
"""

METRIC_STATISTICS = f"""
    WITH {SAMPLES_CTE}
    SELECT metric, count(*) AS samples, avg(value) AS mean_value, median(value) AS median_value,
           min(value) AS min_value, max(value) AS max_value, coalesce(stddev_samp(value), 0) AS std_dev
    FROM samples GROUP BY metric
"""

METRIC_ANOMALIES = f"""
    WITH {SAMPLES_CTE}, centred AS (
        SELECT *, ts < '2024-02-29 00:00:00+00' AS early, median(value) FILTER (early) OVER task AS baseline
        FROM samples WHERE ends_with(metric, '_seconds')
        WINDOW task AS (PARTITION BY metric, deployment, dag_id, task_id)
    ), spread_out AS (
        SELECT *, round(median(abs(value - baseline)) FILTER (early) OVER task, 9) AS spread,
               count(*) FILTER (early) OVER task AS known
        FROM centred WINDOW task AS (PARTITION BY metric, deployment, dag_id, task_id)
    )
    SELECT {SERIES}, ts, value, baseline, spread, round((value - baseline) / spread, 6) AS score
    FROM spread_out WHERE NOT early AND known >= 10 AND spread > 0 AND abs(score) > 6
"""
