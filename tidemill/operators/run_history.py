"""Performance and reliability metrics computed from task instance history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.bands import label_by_threshold, round_for_comparison
from tidemill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_utc,
)
from tidemill.functions.values import is_finite, is_true, percent_change, percent_of
from tidemill.operators.frames import top_row_per_key, null_safe_join, union_all
from tidemill.operators.graphs import explode_tasks
from tidemill.operators.occupancy import compute_occupancy
from tidemill.scratch import IntermediateResults, materialize

TASK_KEY = ["dag_id", "task_id"]
RUN_KEY = ["dag_id", "run_id"]
INSTANCE_KEY = [*RUN_KEY, "task_id"]

# Terminal task instance states, and the pool used for tasks that do not specify one.
FINAL_STATES = ("success", "failed", "upstream_failed", "skipped")
DEFAULT_POOL = "default_pool"


def get_finished_instances(instances: DataFrame) -> DataFrame:
    """Return the distinct successful or failed task instances that have an end date."""
    return instances.filter(
        F.col("state").isin("success", "failed") & F.col("end_date").isNotNull()
    ).distinct()


def with_operator(tasks: DataFrame, dags: DataFrame) -> DataFrame:
    """Add the ``operator`` from each task's first definition, defaulting to "unknown"."""
    first_definitions_df = top_row_per_key(
        explode_tasks(dags).drop("upstream"), TASK_KEY, F.col("position"), lowest=True
    )
    return tasks.join(first_definitions_df.drop("position"), TASK_KEY, "left").fillna(
        {"operator": "unknown"}
    )


def get_timed_successes(instances: DataFrame) -> DataFrame:
    """Return the start date and duration of each distinct successful task instance that has both."""
    is_timed_success = (
        (F.col("state") == "success")
        & is_finite(F.col("duration"))
        & F.col("start_date").isNotNull()
    )
    return (
        instances.filter(is_timed_success)
        .distinct()
        .select(*TASK_KEY, "start_date", "duration")
    )


def compare_with_baseline(
    instances: DataFrame, cutover: date | datetime, max_increase_pct: float = 10.0
) -> DataFrame:
    """Compare each task's mean duration before and since ``cutover``, allowing growth up to ``max_increase_pct``."""
    is_baseline = F.col("start_date") < to_utc(cutover)
    baseline_duration = F.when(is_baseline, F.col("duration"))
    current_duration = F.when(~is_baseline, F.col("duration"))
    change_pct = round_for_comparison(
        percent_change(F.avg(current_duration), F.avg(baseline_duration))
    )
    comparison_df = (
        get_timed_successes(instances)
        .groupBy(*TASK_KEY)
        .agg(
            F.count(baseline_duration).alias("baseline_runs"),
            F.count(current_duration).alias("current_runs"),
            F.avg(baseline_duration).alias("baseline_mean"),
            F.avg(current_duration).alias("current_mean"),
            round_for_comparison(
                F.avg(current_duration) - F.avg(baseline_duration)
            ).alias("difference"),
            change_pct.alias("change_pct"),
            (change_pct <= max_increase_pct).alias("meets_requirements"),
        )
    )
    return comparison_df.filter(
        (F.col("baseline_runs") > 0) & (F.col("current_runs") > 0)
    )


def fit_duration_trends(
    instances: DataFrame, split: date | datetime, min_days: int = 5
) -> DataFrame:
    """Fit a linear regression to each task's durations before ``split`` and compute mean absolute error on the rest.

    The slope is in seconds per day, and the intercept is the predicted duration at ``split``. Tasks with training runs
    on fewer than ``min_days`` distinct days are excluded.
    """
    days_after_split = (
        F.unix_micros("start_date") - F.unix_micros(F.lit(to_utc(split)))
    ) / (SECONDS_PER_DAY * MICROS_PER_SECOND)
    with IntermediateResults(instances.sparkSession) as intermediates:
        runs_df = intermediates.store(
            get_timed_successes(instances).withColumn("x", days_after_split)
        )
        trends_df = (
            runs_df.filter(F.col("x") < 0)
            .groupBy(*TASK_KEY)
            .agg(
                F.count("*").alias("train_rows"),
                F.count_distinct(F.to_date("start_date")).alias("days"),
                F.regr_slope("duration", "x").alias("slope"),
                F.regr_intercept("duration", "x").alias("intercept"),
            )
            .filter(F.col("days") >= min_days)
        )
        trends_df = intermediates.store(trends_df)
        absolute_error = F.abs(
            F.col("duration") - (F.col("intercept") + F.col("slope") * F.col("x"))
        )
        test_runs_by_task = (
            runs_df.filter(F.col("x") >= 0).join(trends_df, TASK_KEY).groupBy(*TASK_KEY)
        )
        test_errors_df = test_runs_by_task.agg(
            F.count("*").alias("test_rows"), F.avg(absolute_error).alias("test_mae")
        )
        result_df = trends_df.join(test_errors_df, TASK_KEY, "left").select(
            *TASK_KEY,
            "train_rows",
            F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
            *[
                round_for_comparison(F.col(name)).alias(name)
                for name in ("slope", "intercept", "test_mae")
            ],
        )
        return materialize(result_df)


def success_rate_by_operator(
    instances: DataFrame, dags: DataFrame, target_pct: int = 99
) -> DataFrame:
    """Count finished, successful and retried tasks per operator and UTC day, and check success against ``target_pct``.

    Instances are aggregated by task and day before joining the definitions, so a busy workflow does not skew the join.
    """
    by_task_and_day = get_finished_instances(instances).groupBy(
        *TASK_KEY, F.to_date("end_date").alias("day")
    )
    daily_df = by_task_and_day.agg(
        F.count("*").alias("finished"),
        F.count_if(F.col("state") == "success").alias("succeeded"),
        F.count_if(F.col("try_number") > 1).alias("retried"),
    )
    totals_df = (
        with_operator(daily_df, dags)
        .groupBy("operator", "day")
        .agg(
            *[F.sum(name).alias(name) for name in ("finished", "succeeded", "retried")]
        )
    )
    return totals_df.withColumns(
        {
            "success_rate": F.col("succeeded") / F.col("finished"),
            "meets_target": 100 * F.col("succeeded") >= target_pct * F.col("finished"),
        }
    )


def compute_task_stability(
    instances: DataFrame, dags: DataFrame, retry_threshold: float = 3
) -> DataFrame:
    """Compute each task's mean retries and successful-run duration variance, plus its operator's mean variance."""
    mean_retries = F.avg(F.greatest(F.col("try_number") - 1.0, F.lit(0.0)))
    success_duration = F.when(
        (F.col("state") == "success") & is_finite(F.col("duration")), F.col("duration")
    )
    by_task = get_finished_instances(instances).groupBy(*TASK_KEY)
    task_stats_df = by_task.agg(
        F.count("*").alias("finished"),
        mean_retries.alias("mean_retries"),
        label_by_threshold(mean_retries, {retry_threshold: "red"}).alias("retry_band"),
        F.var_samp(success_duration).alias("duration_variance"),
    )
    task_stats_df = materialize(with_operator(task_stats_df, dags))
    operator_stats_df = task_stats_df.groupBy("operator").agg(
        F.avg("duration_variance").alias("operator_variance")
    )
    return task_stats_df.join(materialize(operator_stats_df), "operator").select(
        *task_stats_df.columns, "operator_variance"
    )


def success_rate_by_workflow(
    instances: DataFrame, bands: Mapping[float, str]
) -> DataFrame:
    """Compute the success rate of finished tasks, overall and per workflow, for each UTC day and for all time.

    Task instances are deduplicated by latest end date. If a success and a failure tie, the failure is kept.
    """
    finished_df = instances.filter(F.col("state").isin("success", "failed")).select(
        *INSTANCE_KEY, "state", "end_date"
    )
    latest_df = top_row_per_key(
        finished_df, INSTANCE_KEY, F.struct("end_date", F.col("state") == "failed")
    )
    daily_df = latest_df.groupBy("dag_id", F.to_date("end_date").alias("day")).agg(
        F.count("*").alias("finished"),
        F.count_if(F.col("state") == "success").alias("succeeded"),
    )
    totals_df = daily_df.cube("dag_id", "day").agg(
        F.when(F.grouping("dag_id") == 1, "overall")
        .otherwise("workflow")
        .alias("scope"),
        F.when(F.grouping("day") == 1, "all").otherwise("day").alias("period"),
        *[F.sum(name).alias(name) for name in ("finished", "succeeded")],
    )
    success_pct = percent_of(F.col("succeeded"), F.col("finished"))
    result_cols = success_pct.alias("success_pct"), label_by_threshold(
        success_pct, bands
    ).alias("band")
    return totals_df.select(
        "scope", "dag_id", "period", "day", "finished", "succeeded", *result_cols
    )


def deduplicate_instances(instances: DataFrame) -> DataFrame:
    """Keep one row per task instance. Exports may contain duplicates, or a stale running row as well as the final one."""
    order_cols = [
        is_true(F.col("state").isin(*FINAL_STATES)),
        "end_date",
        "start_date",
        "queued_dttm",
        "state",
        "pool",
    ]
    return top_row_per_key(
        instances.select(*INSTANCE_KEY, *order_cols[1:]),
        INSTANCE_KEY,
        F.struct(*order_cols),
    )


def compute_state_distribution(runs: DataFrame, instances: DataFrame) -> DataFrame:
    """Count runs and task instances by state and by the run's logical date in UTC.

    Duplicate runs are resolved by keeping the highest ``id``. Tasks with no matching run have a null day.
    """
    fallback_key = F.when(F.col("run_id").isNull(), F.col("id")).alias("unnamed")
    runs_df = runs.select(
        *RUN_KEY, fallback_key, "id", "state", F.to_date("execution_date").alias("day")
    )
    runs_df = top_row_per_key(runs_df, [*RUN_KEY, "unnamed"], F.col("id"))
    task_counts_df = (
        deduplicate_instances(instances)
        .groupBy(*RUN_KEY, "state")
        .count()
        .join(runs_df.select(*RUN_KEY, "day"), RUN_KEY, "left")
    )
    level_dfs = [
        runs_df.select(
            F.lit("run").alias("level"), "day", "state", F.lit(1).alias("count")
        ),
        task_counts_df.select(F.lit("task").alias("level"), "day", "state", "count"),
    ]
    counts_df = (
        union_all(level_dfs)
        .groupBy("level", "day", "state")
        .agg(F.sum("count").alias("in_state"))
    )
    totals_df = counts_df.groupBy("level", "day").agg(F.sum("in_state").alias("total"))
    share_pct = percent_of(F.col("in_state"), F.col("total"))
    return (
        null_safe_join(counts_df, totals_df, ["level", "day"])
        .withColumn("share_pct", share_pct)
        .drop("total")
    )


def compute_pool_load(
    instances: DataFrame,
    now: date | datetime | None = None,
    window_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute the mean and peak number of queued and running tasks in each pool, for capacity planning.

    Tasks that are still queued or running count up to ``now``, so a stalled pool appears full.
    """
    end_time = F.coalesce(
        "end_date",
        F.when(~is_true(F.col("state").isin(*FINAL_STATES)), F.lit(to_utc(now))),
    )
    queued_interval = F.lit("queued"), "queued_dttm", F.coalesce("start_date", end_time)
    phases = F.stack(
        F.lit(2), *queued_interval, F.lit("running"), "start_date", end_time
    ).alias("phase", "since", "until")
    intervals_df = deduplicate_instances(instances).select(
        F.coalesce("pool", F.lit(DEFAULT_POOL)).alias("pool"), phases
    )
    occupancy_df = compute_occupancy(
        intervals_df, ["pool", "phase"], "since", "until", window_seconds
    )
    return occupancy_df.withColumnsRenamed({"mean": "mean_tasks", "peak": "peak_tasks"})


def compute_pool_saturation(pool_load: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute slot utilization and saturation from :func:`compute_pool_load` output and each pool's ``slots``.

    Slots come from the pool's latest entry. A pool with no entry, or with null or negative slots, is unlimited and
    gets null for both metrics.
    """
    latest_entries_df = top_row_per_key(
        pools.select("pool", "entry_id", "slots"), ["pool"], F.col("entry_id")
    )
    limits_df = latest_entries_df.filter(F.col("slots") >= 0).drop("entry_id")
    agg_exprs = [
        F.zeroifnull(
            F.max(F.when(F.col("phase") == phase, F.col(f"{measure}_tasks")))
        ).alias(f"{measure}_{phase}")
        for phase in ("running", "queued")
        for measure in ("mean", "peak")
    ]
    result_cols = {
        "used_pct": percent_of(F.col("mean_running"), F.col("slots")),
        "saturated": F.col("peak_running") >= F.col("slots"),
    }
    return (
        pool_load.groupBy("pool", "window_start")
        .agg(*agg_exprs)
        .join(limits_df, "pool", "left")
        .withColumns(result_cols)
    )
