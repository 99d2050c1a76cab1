"""Plans that maintain and analyze workflow definitions and run history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import to_utc
from tidemill.jobs import migrations
from tidemill.monitoring.presets import SUCCESS_BANDS
from tidemill.operators import graphs, run_history, workflows
from tidemill.operators.constraints import find_violations
from tidemill.scratch import new_scratch_path
from tidemill.sources import exports
from tidemill.sources.datasets import load, load_tables
from tidemill.sources.tables import Namespace

HISTORY_TABLES = ("dags", "dag_runs", "task_instances", "task_events")
# Date on which the run history was exported.
EXPORT_DATE = date(2024, 4, 8)


def schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade the run history schema and return the new run and task instance columns for each run."""
    namespace = Namespace.scratch(spark, "history")
    namespace.replace_all(load_tables(spark, data_dir, "dag_runs", "task_instances"))
    migrations.upgrade(namespace)
    tasks_by_run = namespace.table("task_instances").read().groupBy(*migrations.RUN_KEY)
    task_stats_df = tasks_by_run.agg(
        F.sum("pool_slots").alias("pool_slots"), F.min("map_index").alias("map_index")
    )
    runs_df = (
        namespace.table("dag_runs")
        .read()
        .join(task_stats_df, list(migrations.RUN_KEY), "left")
        .fillna({"pool_slots": 0})
    )
    added_columns = [
        column.name for column in migrations.ADD_DATA_INTERVALS.added["dag_runs"]
    ]
    return runs_df.select(
        "id", *migrations.RUN_KEY, "state", *added_columns, "pool_slots", "map_index"
    )


def metadata_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the run history to a new namespace, enforcing key constraints and reconciling row counts."""
    source_tables = load_tables(spark, data_dir, "dags", "dag_runs", "task_instances")
    return migrations.migrate_history(
        source_tables, Namespace.scratch(spark, "history")
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive workflows and all runs before 2024-02-15, cascading to dependent rows."""
    conditions = {
        "dags": ~F.col("is_active"),
        "dag_runs": F.col("execution_date") < to_utc(date(2024, 2, 15)),
    }
    return migrations.purge(
        load_tables(spark, data_dir, *HISTORY_TABLES),
        conditions,
        Namespace.scratch(spark, "history"),
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run history keys that violate a unique or not-null constraint."""
    return find_violations(
        load_tables(spark, data_dir, "dag_runs", "task_instances"),
        migrations.HISTORY_UNIQUE_KEYS,
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the run history that have no matching parent row."""
    return find_violations(
        load_tables(spark, data_dir, *HISTORY_TABLES), migrations.HISTORY_FOREIGN_KEYS
    )


def baseline_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each task is at most 10% slower than its baseline after the 2024-03-01 cutover."""
    return run_history.compare_with_baseline(
        load(spark, data_dir, "task_instances"), cutover=date(2024, 3, 1)
    )


def duration_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each task's duration trend on runs up to mid-March 2024 and evaluate its predictions on later runs."""
    return run_history.fit_duration_trends(
        load(spark, data_dir, "task_instances"), split=date(2024, 3, 15)
    )


def operator_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily success rate and retries per operator type, comparing the rate with the 99% target."""
    return run_history.success_rate_by_operator(
        load(spark, data_dir, "task_instances"), load(spark, data_dir, "dags")
    )


def task_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each task's retry rate and duration variability with other tasks of the same operator type."""
    return run_history.compute_task_stability(
        load(spark, data_dir, "task_instances"), load(spark, data_dir, "dags")
    )


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and share of runs and task instances in each state."""
    return run_history.compute_state_distribution(
        load(spark, data_dir, "dag_runs"), load(spark, data_dir, "task_instances")
    )


def pool_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean and peak number of queued and running tasks in each pool."""
    return run_history.compute_pool_load(
        load(spark, data_dir, "task_instances"), now=EXPORT_DATE
    )


def pool_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's hourly slot utilization and identify when it was saturated."""
    return run_history.compute_pool_saturation(
        pool_load(spark, data_dir), load(spark, data_dir, "pools")
    )


def task_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and all-time task success rates, overall and per workflow, with their color bands."""
    return run_history.success_rate_by_workflow(
        load(spark, data_dir, "task_instances"), SUCCESS_BANDS
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's critical path and the slack of all other tasks."""
    return graphs.find_critical_paths(
        load(spark, data_dir, "task_instances"), load(spark, data_dir, "dags")
    )


def workflow_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workflow definition is valid for deployment."""
    return workflows.check_integrity(load(spark, data_dir, "dags"))


def task_graph_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that can never start because they are part of a dependency cycle."""
    return graphs.find_cycles(load(spark, data_dir, "dags"))


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each blocked task to the upstream failures that caused it to be blocked."""
    return graphs.find_root_causes(
        load(spark, data_dir, "task_instances"), load(spark, data_dir, "dags")
    )


def task_definition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed task IDs and dependencies on tasks that do not exist."""
    return workflows.check_tasks(load(spark, data_dir, "dags"))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all workflows' validation issues by category and severity, write a JSON report and read it back."""
    summary_df = workflows.summarize_issues(load(spark, data_dir, "dags"))
    report_path = new_scratch_path(spark, "validation_report")
    exports.write_json(summary_df, report_path)
    return exports.read_json(spark, report_path, summary_df.schema)


def top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent validation issues."""
    return workflows.most_frequent_issues(load(spark, data_dir, "dags"), 10)
