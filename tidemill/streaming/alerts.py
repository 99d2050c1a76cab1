"""Streaming per-series threshold alerts and sessionization of failure events into incidents."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemill.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
)
from tidemill.monitoring.rules import Threshold
from tidemill.monitoring.series import LABELS
from tidemill.sources.tables import Table
from tidemill.streaming.feeds import (
    CLOCK_MARK,
    SAMPLE_LATENESS,
    append_to,
    arrived_in_time,
    punctual_samples,
    with_watermark,
)

_SERIES_SCHEMA = ", ".join(f"{label} string" for label in LABELS)
_SAMPLES_SCHEMA = "times array<bigint>, values array<double>"
_STATE_SCHEMA = (
    f"{_SAMPLES_SCHEMA}, last_seen bigint, pending_at bigint, notified_at bigint"
)
_NOTIFICATION_SCHEMA = f"{_SERIES_SCHEMA}, ts bigint, pending_at bigint, value double"
_UNSET_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class _ThresholdRule:
    """A metric's threshold rule, evaluated per series. All times are in microseconds."""

    is_ceiling: bool
    limit: float
    hold: int
    max_gap: int
    period: int

    def advance(
        self, new_samples: list[tuple[np.ndarray, np.ndarray]], state: GroupState
    ) -> list[tuple[int, int, float]]:
        """Evaluate samples up to the watermark and return (timestamp, breach start, value) for each notification."""
        *buffered_samples, last_seen, pending_at, notified_at = (
            state.get
            if state.exists
            else ([], [], _UNSET_TIMESTAMP, _UNSET_TIMESTAMP, _UNSET_TIMESTAMP)
        )
        times, values = _merge_max_per_timestamp([buffered_samples, *new_samples])
        watermark = state.getCurrentWatermarkMs() * 1000
        notifications = []
        ready_mask = (times > last_seen) & (times <= watermark)
        buffer_mask = times > watermark
        if ready_mask.any():
            ready_times = times[ready_mask]
            ready_values = values[ready_mask]
            breach_starts = self._run_starts(
                ready_times, ready_values, last_seen, pending_at
            )
            firing_indices = np.flatnonzero(
                (breach_starts != _UNSET_TIMESTAMP)
                & (ready_times - breach_starts >= self.hold)
            )
            firing_times = ready_times[firing_indices]
            while (
                next_index := np.searchsorted(firing_times, notified_at + self.period)
            ) < len(firing_indices):
                notified_at = int(firing_times[next_index])
                notifications.append(
                    (
                        notified_at,
                        breach_starts[firing_indices[next_index]],
                        ready_values[firing_indices[next_index]],
                    )
                )
            last_seen = int(ready_times[-1])
            pending_at = int(breach_starts[-1])
        timeout_at = (
            int(times[buffer_mask][0])
            if buffer_mask.any()
            else max(last_seen + self.max_gap, notified_at + self.period)
        )
        if timeout_at > watermark:
            state.update(
                (
                    times[buffer_mask].tolist(),
                    values[buffer_mask].tolist(),
                    last_seen,
                    pending_at,
                    notified_at,
                )
            )
            state.setTimeoutTimestamp(timeout_at // 1000)
        else:
            state.remove()
        return notifications

    def _run_starts(
        self, times: np.ndarray, values: np.ndarray, last_seen: int, pending_at: int
    ) -> np.ndarray:
        """Return the breach start time for each breaching sample, continuing any breach carried over in state."""
        is_breach = values > self.limit if self.is_ceiling else values < self.limit
        follows_breach = np.concatenate(
            [[pending_at != _UNSET_TIMESTAMP], is_breach[:-1]]
        )
        continues_breach = follows_breach & (
            np.diff(times, prepend=last_seen) <= self.max_gap
        )
        return np.where(
            is_breach,
            np.maximum.accumulate(np.where(continues_breach, pending_at, times)),
            _UNSET_TIMESTAMP,
        )


def _pack_samples_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate samples and pre-aggregate each batch into one row per series before the shuffle."""
    for batch in batches:
        deduplicated = (
            pa.table(batch)
            .group_by([*LABELS, "at"], use_threads=False)
            .aggregate([("value", "max")])
        )
        packed = deduplicated.group_by(list(LABELS), use_threads=False).aggregate(
            [("at", "list"), ("value_max", "list")]
        )
        yield from packed.select([*LABELS, "at_list", "value_max_list"]).to_batches()


def _merge_max_per_timestamp(chunks: list) -> tuple[np.ndarray, np.ndarray]:
    """Merge (times, values) chunks into one pair sorted by time, keeping the maximum value per timestamp."""
    times = np.concatenate(
        [np.asarray(chunk_times, np.int64) for chunk_times, _ in chunks]
    )
    values = np.concatenate(
        [np.asarray(chunk_values, np.float64) for _, chunk_values in chunks]
    )
    sort_order = np.lexsort((-values, times))
    unique_times, first_indices = np.unique(times[sort_order], return_index=True)
    return unique_times, values[sort_order][first_indices]


def notify_on_breaches(
    samples_df: DataFrame,
    thresholds: Mapping[str, Threshold],
    outbox: Table,
    checkpoint: str,
    max_gap: int = 5 * SECONDS_PER_MINUTE,
    period: int = SECONDS_PER_HOUR,
    lateness: int = SAMPLE_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Append a notification, at most once per ``period``, when a series breaches its threshold for the hold duration.

    A breach ends at a non-breaching sample or a gap longer than ``max_gap`` seconds. Samples arrive out of order, so
    they are buffered until the watermark passes them. Per-series state is bounded by ``lateness`` plus one micro-batch.
    """
    if period <= 0:
        raise ValueError("the period must be positive")
    rules_by_metric = {
        metric: _ThresholdRule(
            t.comparison == ">",
            t.limit,
            t.hold * MICROS_PER_SECOND,
            max_gap * MICROS_PER_SECOND,
            period * MICROS_PER_SECOND,
        )
        for metric, t in thresholds.items()
    }

    def evaluate_series(
        labels: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Spark pads the output frames with empty rows, which triggers a pandas FutureWarning on every batch.
        warnings.filterwarnings(
            "ignore",
            category=FutureWarning,
            module=r"pyspark\.sql\.pandas\.serializers",
        )
        new_samples = [
            chunk for batch in batches for chunk in zip(batch["times"], batch["values"])
        ]
        if labels[0] != CLOCK_MARK and (
            notifications := rules_by_metric[labels[0]].advance(new_samples, state)
        ):
            yield pd.DataFrame(
                [(*labels, *notification) for notification in notifications],
                columns=[*LABELS, "ts", "pending_at", "value"],
            )

    notifications_df = (
        punctual_samples(samples_df, F.col("metric").isin(*thresholds), lateness)
        .select(*LABELS, F.unix_micros("ts").alias("at"), "value")
        .mapInArrow(_pack_samples_by_series, f"{_SERIES_SCHEMA}, {_SAMPLES_SCHEMA}")
        .withColumn("newest", F.timestamp_micros(F.array_max("times")))
        .transform(with_watermark, "newest", lateness)
        .groupBy(*LABELS)
        .applyInPandasWithState(
            evaluate_series,
            _NOTIFICATION_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns({name: F.timestamp_micros(name) for name in ("ts", "pending_at")})
    )
    return append_to(notifications_df, outbox, checkpoint, every)


def track_incidents(
    events_df: DataFrame,
    incidents_table: Table,
    checkpoint: str,
    gap: int = 30 * SECONDS_PER_MINUTE,
    lateness: int = SECONDS_PER_HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize failures at most ``gap`` seconds apart by environment and workflow, and append closed incidents."""
    # Merge sessions locally before the shuffle so that a constantly failing workflow does not cause task skew.
    events_df.sparkSession.conf.set(
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true"
    )
    failures_df = events_df.where(F.col("event_type").isin("failure", CLOCK_MARK))
    sessions_df = (
        failures_df.where(arrived_in_time("event_time", "logged_at", lateness))
        .transform(with_watermark, "event_time", lateness)
        .select("event_id", "event_type", "environment", "dag_id", "event_time")
        .dropDuplicates(["event_id", "event_time"])
        .groupBy(
            "event_type",
            "environment",
            "dag_id",
            F.session_window("event_time", f"{gap} seconds"),
        )
        .agg(
            F.min("event_time").alias("opened_at"),
            F.max("event_time").alias("last_failure_at"),
            F.count_if(F.col("event_type") == "failure").alias("failures"),
        )
    )
    # Drop CLOCK_MARK heartbeats by failure count: a filter on event_type would be pushed down below the watermark.
    incidents_df = sessions_df.where(F.col("failures") > 0).drop(
        "event_type", "session_window"
    )
    return append_to(incidents_df, incidents_table, checkpoint, every)
