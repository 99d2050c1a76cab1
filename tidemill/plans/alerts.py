"""Plans that replay the standard alert rules and policies and generate alerts from task events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.jobs.alerting import run_policies
from tidemill.monitoring import notifications, presets
from tidemill.monitoring.policies import Policy
from tidemill.monitoring.rules import Rule, alert_states, fired_alerts
from tidemill.monitoring.series import LABELS
from tidemill.operators.frames import union_all
from tidemill.sources.datasets import load
from tidemill.sources.tables import Namespace

ALERT_TIME_COLUMNS = ("pending_at", "firing_at", "last_at")


def _materialize(table_name: str, df: DataFrame) -> DataFrame:
    return Namespace.scratch(df.sparkSession, "alerting").table(table_name).replace(df)


def _run_policies(
    spark: SparkSession, data_dir: str, policies: Sequence[Policy]
) -> dict[str, DataFrame]:
    return run_policies(
        load(spark, data_dir, "metric_samples"),
        policies,
        Namespace.scratch(spark, "alerting"),
    )


def _replay_policy(spark: SparkSession, data_dir: str, policy: Policy) -> DataFrame:
    firings_df = _run_policies(spark, data_dir, [policy])["firings"]
    return firings_df.select(
        "deployment", "condition_name", "window_start", "firing_groups"
    )


def _replay_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    return _materialize(
        "alerts", fired_alerts(load(spark, data_dir, "metric_samples"), rules)
    )


def health_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which each condition of the platform health policy was met."""
    return _replay_policy(spark, data_dir, presets.HEALTH_POLICY)


def workflow_failure_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which each condition of the workflow failure policy was met."""
    return _replay_policy(spark, data_dir, presets.WORKFLOW_FAILURE_POLICY)


def task_duration_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which each condition of the task duration policy was met."""
    return _replay_policy(spark, data_dir, presets.TASK_DURATION_POLICY)


def policy_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the holds, incidents and routed notifications of the three alert policies into one event log."""
    tables = _run_policies(spark, data_dir, presets.ALL_POLICIES)
    table_names_by_kind = {
        "hold": "holds",
        "incident": "incidents",
        "notification": "outbox",
    }
    events_df = union_all(
        tables[name].withColumn("kind", F.lit(kind))
        for kind, name in table_names_by_kind.items()
    )
    return events_df.select(
        "kind",
        "policy",
        "deployment",
        "event_at",
        "channel",
        "environment",
        "firings",
        "closed_at",
        "severity",
    )


def health_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the health rules."""
    return _replay_rules(spark, data_dir, presets.HEALTH_RULES).select(
        *LABELS, "severity", *ALERT_TIME_COLUMNS
    )


def performance_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the parse time, task duration and queue time rules."""
    return _replay_rules(spark, data_dir, presets.PERFORMANCE_RULES).select(
        "rule_name", *LABELS, "severity", *ALERT_TIME_COLUMNS
    )


def workflow_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the workflow failure and delay rules."""
    return _replay_rules(spark, data_dir, presets.WORKFLOW_RULES).select(
        "rule_name", *LABELS, *ALERT_TIME_COLUMNS
    )


def resource_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the CPU, memory and disk rules, each with its peak average value."""
    alerts_df = _replay_rules(spark, data_dir, presets.RESOURCE_RULES)
    return alerts_df.select(
        "metric", "deployment", "component", *ALERT_TIME_COLUMNS, "peak_value"
    )


def environment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state (pending or firing) of each environment's health rule at every evaluation that breaches it."""
    states_df = alert_states(
        load(spark, data_dir, "metric_samples"), presets.ENVIRONMENT_RULES
    )
    return _materialize("alert_states", states_df).drop("rule_name")


def task_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by task events."""
    alerts_df = notifications.alert_records(
        load(spark, data_dir, "task_events"), load(spark, data_dir, "dags")
    )
    return _materialize("task_alerts", alerts_df).drop(
        "event_type", "run_id", "subject", "payload"
    )


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure notifications, throttled to one per workflow per hour and routed to each environment's channels."""
    return _materialize(
        "outbox",
        notifications.failure_notifications(load(spark, data_dir, "task_events")),
    )


def incident_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each workflow's failures into incidents with a one-day gap, and add the time of its next success."""
    return notifications.failure_incidents(
        load(spark, data_dir, "task_events"), load(spark, data_dir, "dag_runs")
    )
