"""Standard alert rules, alert policies and dashboards. Hold durations, ranges and windows are in seconds."""

from __future__ import annotations

from tidemill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)
from tidemill.monitoring.policies import Condition, Policy
from tidemill.monitoring.rollups import Rollup
from tidemill.monitoring.rules import Rule, Threshold
from tidemill.monitoring.series import Selector

HEALTHY = Selector("environment_healthy")
WEBSERVER = Selector("webserver_health")
DATABASE = Selector("database_health")
HEARTBEAT = Selector("scheduler_heartbeat")
EVICTIONS = Selector("pod_evictions")
CPU = Selector("cpu_utilization")
MEMORY = Selector("memory_utilization")
DISK = Selector("disk_utilization")
PARSE_TIME = Selector("dag_parse_seconds")
RUN_COUNT = Selector("dag_run_count")
RUN_DURATION = Selector("dag_duration_seconds")
RUN_DELAY = Selector("dag_delay_seconds")
RUN_FAILURES = Selector("dag_failed_count")
CRITICAL_RUN_FAILURES = Selector(
    "dag_failed_count", {"dag_id": ("etl_main", "data_sync", "reports_gen")}
)
TASK_DURATION = Selector("task_duration_seconds")
CRITICAL_TASK_DURATION = Selector(
    "task_duration_seconds", {"task_id": ("extract", "process", "load_data")}
)
QUEUE_TIME = Selector("task_queued_seconds")
TASK_FAILURES = Selector("task_failed_count")

PER_DEPLOYMENT = ("deployment",)
PER_COMPONENT = ("deployment", "component")
PER_WORKFLOW = ("deployment", "dag_id")
PER_TASK = ("deployment", "dag_id", "task_id")

HEALTH_RULES = (
    Rule(
        "environment_unhealthy",
        HEALTHY,
        "latest",
        Threshold("<", 1, hold=60),
        "critical",
    ),
    Rule(
        "webserver_down", WEBSERVER, "latest", Threshold("<", 1, hold=180), "critical"
    ),
    Rule(
        "database_unreachable",
        DATABASE,
        "latest",
        Threshold("<", 1, hold=120),
        "critical",
    ),
    Rule(
        "scheduler_stalled", HEARTBEAT, "rate", Threshold("<", 1, hold=300), "critical"
    ),
    Rule(
        "pods_evicted",
        EVICTIONS,
        "increase",
        Threshold(">", 0),
        range=10 * SECONDS_PER_MINUTE,
    ),
)

PERFORMANCE_RULES = (
    Rule("slow_parsing", PARSE_TIME, "mean", Threshold(">", 30, hold=300)),
    Rule(
        "critical_task_duration",
        CRITICAL_TASK_DURATION,
        "latest",
        Threshold(">", 900, hold=300),
        "critical",
    ),
    Rule("task_duration", TASK_DURATION, "latest", Threshold(">", 600, hold=300)),
    Rule("queue_time", QUEUE_TIME, "latest", Threshold(">", 300, hold=300)),
)

WORKFLOW_RULES = (
    Rule(
        "critical_failure",
        CRITICAL_RUN_FAILURES,
        "increase",
        Threshold(">", 0),
        "critical",
    ),
    Rule(
        "high_failure_rate",
        RUN_FAILURES,
        "increase",
        Threshold(">", 3, hold=300),
        "warning",
        SECONDS_PER_HOUR,
        PER_DEPLOYMENT,
    ),
    Rule(
        "repeated_failures",
        RUN_FAILURES,
        "increase",
        Threshold(">", 2, hold=600),
        "warning",
        SECONDS_PER_DAY,
        PER_WORKFLOW,
    ),
    Rule("schedule_delay", RUN_DELAY, "latest", Threshold(">", 900, hold=300)),
)

RESOURCE_RULES = (
    Rule(
        "high_cpu",
        CPU,
        "latest",
        Threshold(">", 0.8, hold=600),
        group_by=("metric", *PER_COMPONENT),
    ),
    Rule(
        "high_memory",
        MEMORY,
        "latest",
        Threshold(">", 0.85, hold=600),
        group_by=("metric", *PER_COMPONENT),
    ),
    Rule(
        "high_disk",
        DISK,
        "latest",
        Threshold(">", 0.9, hold=600),
        group_by=("metric", *PER_COMPONENT),
    ),
)


def build_environment_rule(environment: str, hold_seconds: int, severity: str) -> Rule:
    """Build the health rule for one environment with the given hold duration and severity."""
    selector = Selector("environment_healthy", {"environment": environment})
    return Rule(
        f"{environment}_environment_issue",
        selector,
        "latest",
        Threshold("<", 1, hold_seconds),
        severity,
    )


ENVIRONMENT_RULES = (
    build_environment_rule("prod", 60, "critical"),
    build_environment_rule("qa", 300, "warning"),
    build_environment_rule("dev", 600, "info"),
)

ALL_RULES = (
    HEALTH_RULES
    + PERFORMANCE_RULES
    + WORKFLOW_RULES
    + RESOURCE_RULES
    + ENVIRONMENT_RULES
)

HEALTH_POLICY = Policy(
    "health_policy",
    (
        Condition(
            Rollup("environment_healthy", HEALTHY, "mean", 60, "min"),
            Threshold("<", 1, hold=60),
        ),
        Condition(
            Rollup("webserver_health", WEBSERVER, "mean", 60, "min"),
            Threshold("<", 1, hold=180),
        ),
        Condition(
            Rollup("database_health", DATABASE, "mean", 60, "min"),
            Threshold("<", 1, hold=120),
        ),
        Condition(
            Rollup("scheduler_heartbeat", HEARTBEAT, "rate", 60, "sum"),
            Threshold("<", 1, hold=300),
        ),
        Condition(
            Rollup("pod_evictions", EVICTIONS, "rate", 300, "sum"), Threshold(">", 0)
        ),
        Condition(
            Rollup("cpu_utilization", CPU, "p95", 300, "mean", PER_COMPONENT),
            Threshold(">", 0.8, hold=600),
            min_groups=3,
        ),
        Condition(
            Rollup("memory_utilization", MEMORY, "p95", 300, "mean", PER_COMPONENT),
            Threshold(">", 0.85, hold=600),
            min_groups=3,
        ),
    ),
)

WORKFLOW_FAILURE_POLICY = Policy(
    "workflow_failure_policy",
    (
        Condition(
            Rollup(
                "critical_failure",
                CRITICAL_RUN_FAILURES,
                "delta",
                60,
                "sum",
                PER_WORKFLOW,
            ),
            Threshold(">", 0),
        ),
        Condition(
            Rollup("high_failure_rate", RUN_FAILURES, "delta", SECONDS_PER_HOUR, "sum"),
            Threshold(">", 3, hold=300),
        ),
        Condition(
            Rollup(
                "repeated_failures",
                RUN_FAILURES,
                "delta",
                SECONDS_PER_DAY,
                "sum",
                PER_WORKFLOW,
            ),
            Threshold(">", 2, hold=600),
        ),
        Condition(
            Rollup("schedule_delay", RUN_DELAY, "p95", 300, "mean", PER_WORKFLOW),
            Threshold(">", 900, hold=300),
        ),
    ),
)

TASK_DURATION_POLICY = Policy(
    "task_duration_policy",
    (
        Condition(
            Rollup(
                "critical_duration",
                CRITICAL_TASK_DURATION,
                "p95",
                300,
                "mean",
                PER_TASK,
            ),
            Threshold(">", 900, hold=300),
        ),
        Condition(
            Rollup("standard_duration", TASK_DURATION, "p95", 300, "mean", PER_TASK),
            Threshold(">", 600, hold=300),
        ),
        Condition(
            Rollup(
                "duration_trend",
                TASK_DURATION,
                "change",
                SECONDS_PER_HOUR,
                "mean",
                PER_TASK,
            ),
            Threshold(">", 300, hold=SECONDS_PER_HOUR),
            min_groups=3,
        ),
        Condition(
            Rollup("queue_time", QUEUE_TIME, "p95", 300, "mean", PER_TASK),
            Threshold(">", 300, hold=300),
        ),
    ),
)

ALL_POLICIES = (HEALTH_POLICY, WORKFLOW_FAILURE_POLICY, TASK_DURATION_POLICY)

# Thresholds evaluated against each sample of the live stream, keyed by metric.
LIVE_THRESHOLDS = {
    "task_duration_seconds": Threshold(">", 600, hold=300),
    "task_queued_seconds": Threshold(">", 300, hold=300),
    "dag_delay_seconds": Threshold(">", 900, hold=300),
    "environment_healthy": Threshold("<", 1, hold=60),
}

LOWEST = float("-inf")
SUCCESS_BANDS = {LOWEST: "red", 95: "yellow", 99: "green"}
UPTIME_BANDS = {LOWEST: "red", 99: "yellow", 99.9: "green"}


def overview_panels(window: int = 5 * SECONDS_PER_MINUTE) -> list[Rollup]:
    """Return panels for health, parse time, heartbeat, CPU and memory per deployment."""
    return [
        Rollup(
            "environment_healthy",
            HEALTHY,
            "mean",
            window,
            "min",
            bands={LOWEST: "red", 1: "green"},
        ),
        Rollup(
            "dag_parse_seconds", PARSE_TIME, "p95", window, "mean", bands={30: "red"}
        ),
        Rollup("scheduler_heartbeat", HEARTBEAT, "rate", window, "mean"),
        Rollup(
            "cpu_utilization",
            CPU,
            "mean",
            window,
            "mean",
            PER_COMPONENT,
            bands={0.8: "red"},
        ),
        Rollup(
            "memory_utilization",
            MEMORY,
            "mean",
            window,
            "mean",
            PER_COMPONENT,
            bands={0.85: "red"},
        ),
    ]


def availability_panels(
    uptime_window: int = SECONDS_PER_DAY, pod_window: int = 5 * SECONDS_PER_MINUTE
) -> list[Rollup]:
    """Return panels for service uptime per deployment and pod count per component."""
    bands = {LOWEST: "red", 0.99: "yellow", 0.999: "green"}
    return [
        Rollup(
            "environment_uptime", HEALTHY, "mean", uptime_window, "mean", bands=bands
        ),
        Rollup(
            "webserver_uptime", WEBSERVER, "mean", uptime_window, "mean", bands=bands
        ),
        Rollup("database_uptime", DATABASE, "mean", uptime_window, "mean", bands=bands),
        Rollup("pods", CPU, "mean", pod_window, "instances", PER_COMPONENT),
    ]


def workflow_panels(window: int = SECONDS_PER_HOUR) -> list[Rollup]:
    """Return panels for duration, delay, run rate and failure rate per workflow, across deployments."""
    group_by = ("dag_id",)
    return [
        Rollup("duration_p95", RUN_DURATION, "p95", window, "mean", group_by),
        Rollup(
            "delay_p95", RUN_DELAY, "p95", window, "mean", group_by, bands={300: "red"}
        ),
        Rollup("run_rate", RUN_COUNT, "rate", window, "sum", group_by),
        Rollup("failure_rate", RUN_FAILURES, "rate", window, "sum", group_by),
    ]


def task_panels(window: int = 5 * SECONDS_PER_MINUTE) -> list[Rollup]:
    """Return panels for duration, queue time and failure rate per task, across deployments."""
    group_by = ("dag_id", "task_id")
    return [
        Rollup(
            "duration_p95",
            TASK_DURATION,
            "p95",
            window,
            "mean",
            group_by,
            bands={600: "yellow", 900: "red"},
        ),
        Rollup(
            "queue_p95", QUEUE_TIME, "p95", window, "mean", group_by, bands={300: "red"}
        ),
        Rollup("failure_rate", TASK_FAILURES, "rate", window, "sum", group_by),
    ]
