"""Downsampling, dashboards and statistics over the stored metric samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)
from tidemill.monitoring import presets, rollups, series, statistics
from tidemill.monitoring.series import metric_ends_with
from tidemill.sources.datasets import load
from tidemill.sources.tables import Namespace

FIVE_MINUTES = 5 * SECONDS_PER_MINUTE


def is_gauge() -> Column:
    return metric_ends_with("_healthy", "_health", "_utilization", "_seconds")


def is_counter() -> Column:
    return F.col("metric").isin(
        "scheduler_heartbeat", "pod_evictions"
    ) | metric_ends_with("_count")


def is_timing_or_utilization() -> Column:
    return metric_ends_with("_seconds", "_utilization")


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples")


def _publish_dashboard(table_name: str, panels_df: DataFrame) -> DataFrame:
    return (
        Namespace.scratch(panels_df.sparkSession, "dashboards")
        .table(table_name)
        .replace(panels_df)
    )


def align_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each gauge series to five-minute means, sums and 95th percentiles."""
    return series.align_gauges(
        _load_samples(spark, data_dir).filter(is_gauge()), FIVE_MINUTES
    )


def align_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each counter series to five-minute deltas and rates, accounting for counter resets."""
    return series.align_counters(
        _load_samples(spark, data_dir).filter(is_counter()), FIVE_MINUTES
    )


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timing and utilisation sample with the trailing five-minute mean of its series."""
    return series.trailing_mean(
        _load_samples(spark, data_dir).filter(is_timing_or_utilization()), FIVE_MINUTES
    )


def trailing_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter sample with its series' increase over the trailing five minutes, hour and day."""
    window_seconds = {
        "increase_5m": FIVE_MINUTES,
        "increase_1h": SECONDS_PER_HOUR,
        "increase_24h": SECONDS_PER_DAY,
    }
    increases_df = series.trailing_increases(
        _load_samples(spark, data_dir).filter(is_counter()), window_seconds
    )
    return increases_df.withColumn("rate_5m", F.col("increase_5m") / FIVE_MINUTES)


def overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overview panels for each deployment, with their threshold bands."""
    return _publish_dashboard(
        "overview",
        rollups.panel_rows(_load_samples(spark, data_dir), presets.overview_panels()),
    )


def availability_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each deployment's daily uptime, its threshold band, and five-minute pod counts per component."""
    return _publish_dashboard(
        "availability",
        rollups.panel_rows(
            _load_samples(spark, data_dir), presets.availability_panels()
        ),
    )


def uptime_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 30-day uptime per deployment and day, with its threshold band for the 99.9% target."""
    return rollups.trailing_uptime(
        _load_samples(spark, data_dir), presets.HEALTHY, 30, presets.UPTIME_BANDS
    )


def workflow_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly panels for each workflow."""
    return _publish_dashboard(
        "workflows",
        rollups.panel_columns(
            _load_samples(spark, data_dir), presets.workflow_panels()
        ),
    )


def task_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five-minute panels for each task."""
    return _publish_dashboard(
        "tasks",
        rollups.panel_columns(_load_samples(spark, data_dir), presets.task_panels()),
    )


def success_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly run success rate and its threshold band for each deployment and each workflow."""
    scope_columns = {"deployment": "deployment", "workflow": "dag_id"}
    samples_df = _load_samples(spark, data_dir)
    return rollups.success_rates(
        samples_df,
        "dag_succeeded_count",
        "dag_run_count",
        scope_columns,
        SECONDS_PER_HOUR,
        presets.SUCCESS_BANDS,
    )


def top_slow_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration time series of the ten tasks with the highest five-minute p95 duration."""
    duration_rollup = rollups.Rollup(
        "duration",
        presets.TASK_DURATION,
        "p95",
        FIVE_MINUTES,
        "mean",
        ("dag_id", "task_id"),
    )
    return rollups.top_curves(
        _load_samples(spark, data_dir), duration_rollup, 10, "task_rank"
    )


def top_failing_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five workflows with the highest failure rate in any five-minute window."""
    samples_df = _load_samples(spark, data_dir)
    top_df = rollups.top_peak_rates(
        samples_df, presets.RUN_FAILURES, ("dag_id",), FIVE_MINUTES, 5, "dag_rank"
    )
    return top_df.withColumnRenamed("total", "failures")


def top_slow_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration time series of the ten workflows with the highest five-minute p95 duration."""
    duration_rollup = rollups.Rollup(
        "duration", presets.RUN_DURATION, "p95", FIVE_MINUTES, "mean", ("dag_id",)
    )
    return rollups.top_curves(
        _load_samples(spark, data_dir), duration_rollup, 10, "dag_rank"
    )


def top_failing_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tasks with the highest failure rate in any five-minute window."""
    samples_df = _load_samples(spark, data_dir)
    top_df = rollups.top_peak_rates(
        samples_df,
        presets.TASK_FAILURES,
        ("dag_id", "task_id"),
        FIVE_MINUTES,
        10,
        "task_rank",
    )
    return top_df.withColumnRenamed("total", "failures")


def metric_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median, range and standard deviation of each metric."""
    return statistics.summarize_metrics(_load_samples(spark, data_dir))


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate fleet-wide daily p50, p95 and p99 of each timing and utilisation metric."""
    return statistics.daily_percentiles(
        _load_samples(spark, data_dir).filter(is_timing_or_utilization())
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the series and pod cardinality of each environment, for sizing metric storage."""
    return statistics.estimate_cardinality(_load_samples(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing samples from 2024-02-29 onward that are outliers against the baseline before that date."""
    timings_df = _load_samples(spark, data_dir).filter(metric_ends_with("_seconds"))
    return statistics.find_anomalies(timings_df, learn_before=date(2024, 2, 29))
