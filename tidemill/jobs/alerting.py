"""Evaluate alert policies over stored samples to produce incidents and a notification outbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.clock import add_seconds
from tidemill.monitoring.notifications import DEFAULT_ROUTING, Routing, route
from tidemill.monitoring.policies import Policy, deployment_environments, policy_firings
from tidemill.operators.frames import union_all
from tidemill.operators.sessions import chain_spans
from tidemill.operators.throttle import throttle_grid
from tidemill.sources.tables import Namespace

ALERT_KEY_COLUMNS = ["policy", "deployment"]


def run_policies(
    samples_df: DataFrame,
    policies: Sequence[Policy],
    namespace: Namespace,
    routing: Routing = DEFAULT_ROUTING,
) -> dict[str, DataFrame]:
    """Overwrite four tables in ``namespace`` together and return their DataFrames by name. No notifications are sent.

    ``firings`` has each window in which a condition is met, dated at the window end, when its value is first known.
    ``holds`` has one row per policy, deployment and firing time ``event_at``. ``incidents`` sessionizes those rows by
    the policy's inactivity gap, and ``outbox`` has the ones that pass the rate limit, once per channel.
    """
    staged = {
        "firings": namespace.table("firings").stage(
            policy_firings(samples_df, policies)
        )
    }
    grouped_firings = staged["firings"].rows.groupBy(
        *ALERT_KEY_COLUMNS, F.col("window_end").alias("event_at")
    )
    firing_counts_df = grouped_firings.agg(F.count("*").alias("firings"))
    staged["holds"] = namespace.table("holds").stage(
        firing_counts_df.join(deployment_environments(samples_df), "deployment")
    )
    alerts_df = staged["holds"].rows
    outbox_df = route(_get_due_notifications(alerts_df, policies), routing)
    staged |= namespace.stage_all(
        {"incidents": _build_incidents(alerts_df, policies), "outbox": outbox_df}
    )
    namespace.publish_all(staged)
    return {name: staged_table.rows for name, staged_table in staged.items()}


def _build_incidents(alerts_df: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    inactivity_gap = F.coalesce(
        *[
            F.when(F.col("policy") == policy.name, policy.close_after)
            for policy in policies
        ]
    )
    sessionized_df = chain_spans(
        alerts_df, ALERT_KEY_COLUMNS, "event_at", "event_at", inactivity_gap
    )
    incidents_df = sessionized_df.groupBy(
        *ALERT_KEY_COLUMNS, "environment", "opened_at"
    ).agg(
        F.sum("firings").alias("firings"),
        add_seconds(F.max("event_at"), inactivity_gap).alias("closed_at"),
    )
    return incidents_df.withColumnRenamed("opened_at", "event_at")


def _get_due_notifications(
    alerts_df: DataFrame, policies: Sequence[Policy]
) -> DataFrame:
    def throttle_for_period(period: int) -> DataFrame:
        policy_names = [
            policy.name for policy in policies if policy.notify_every == period
        ]
        return throttle_grid(
            alerts_df.filter(F.col("policy").isin(policy_names)),
            ALERT_KEY_COLUMNS,
            "event_at",
            period,
        )

    due_df = union_all(
        map(throttle_for_period, {policy.notify_every for policy in policies})
    )
    return alerts_df.join(due_df, [*ALERT_KEY_COLUMNS, "event_at"], "left_semi")
