"""Test the run history, workflow, booking, backup and metric analyses against hand-computed values."""

from __future__ import annotations

import math
from datetime import date

from tests.support import time_at, bucket, collect_sorted_rows, sample, table
from tidemill.jobs.settings import detect_variable_drift
from tidemill.monitoring import presets
from tidemill.operators import backups, graphs, reports, run_history, workflows

ONE, TWO = date(2024, 3, 1), date(2024, 3, 2)


def make_task_instances_df(spark, *rows: dict):
    """Create a ``task_instances`` DataFrame. Each row gets a unique ``run_id`` unless it specifies one."""
    defaults = dict(dag_id="d", task_id="t", state="success")
    return table(
        spark,
        "task_instances",
        [defaults | dict(run_id=f"r{n}") | row for n, row in enumerate(rows)],
    )


def make_dag(dag_id: str, *tasks: tuple, **extra_fields) -> dict:
    return dict(
        dag_id=dag_id,
        tasks=[
            dict(task_id=task_id, upstream=list(upstream))
            for task_id, *upstream in tasks
        ],
        **extra_fields,
    )


def test_slowdown_at_threshold_passes_and_zero_baseline_returns_null(spark):
    timings = {
        "edge": ([8, 12], [11]),
        "slow": ([10], [11.01]),
        "zero": ([0], [1]),
        "new": ([], [5, math.nan]),
    }
    rows = [
        dict(task_id=task_id, duration=float(duration), start_date=time_at(offset))
        for task_id, durations_by_period in timings.items()
        for offset, durations in zip((-0.000001, 0), durations_by_period)
        for duration in durations
    ]
    comparison_df = run_history.compare_with_baseline(
        make_task_instances_df(spark, *rows), cutover=ONE
    )
    assert collect_sorted_rows(
        comparison_df,
        "task_id",
        "baseline_runs",
        "difference",
        "change_pct",
        "meets_requirements",
    ) == [
        ("edge", 2, 1.0, 10.0, True),
        ("slow", 1, 1.01, 10.1, False),
        ("zero", 1, 1.0, None, None),
    ]


def test_success_rate_by_operator_and_task_stability(spark):
    tasks = [
        dict(task_id=task_id, operator=operator)
        for task_id, operator in (("t", "Sql"), ("t", "Later"), ("u", "Sql"))
    ]
    dags_df = table(spark, "dags", [dict(dag_id="d", tasks=tasks)])
    rows = [dict(try_number=1, duration=5.0)] * 97 + [
        dict(state="failed", try_number=2, duration=90.0)
    ]
    rows += [
        dict(task_id="u", try_number=4, duration=seconds) for seconds in (1.0, 3.0)
    ]
    rows += [dict(task_id="gone", run_id="same", state="failed")] * 2 + [
        dict(state="skipped")
    ]
    history_df = make_task_instances_df(
        spark, *[row | dict(end_date=time_at()) for row in rows]
    )
    assert collect_sorted_rows(
        run_history.success_rate_by_operator(history_df, dags_df)
    ) == [
        ("Sql", ONE, 100, 99, 3, 0.99, True),
        ("unknown", ONE, 1, 0, 0, 0.0, False),
    ]
    assert collect_sorted_rows(
        run_history.compute_task_stability(history_df, dags_df).drop("dag_id")
    ) == [
        ("gone", 1, 0.0, None, None, "unknown", None),
        ("t", 98, 1 / 98, None, 0.0, "Sql", 1.0),
        ("u", 2, 3.0, "red", 2.0, "Sql", 1.0),
    ]


def test_success_rate_deduplicates_tasks_and_separates_null_day_from_all_time_rollup(
    spark,
):
    outcomes = [
        ("a", "failed", time_at()),
        ("a", "success", time_at(1)),
        ("b", "success", time_at()),
        ("b", "failed", time_at()),
    ]
    rows = [
        dict(run_id=run_id, state=state, end_date=end_date)
        for run_id, state, end_date in [*outcomes, ("c", "success", None)]
    ]
    rates_df = run_history.success_rate_by_workflow(
        make_task_instances_df(spark, *rows, dict(state="running")),
        presets.SUCCESS_BANDS,
    )
    periods = [("all", None, 3, 2, 200 / 3, "red"), ("day", ONE, 2, 1, 50.0, "red")]
    periods.append(("day", None, 1, 1, 100.0, "green"))
    scopes = [("overall", None), ("workflow", "d")]
    assert collect_sorted_rows(rates_df) == [
        (*scope, *period) for scope in scopes for period in periods
    ]


def test_state_distribution_deduplicates_and_groups_orphan_tasks_under_null_day(spark):
    run_states = [
        (1, "r", "running"),
        (2, "r", "success"),
        (3, None, "failed"),
        (4, None, "failed"),
        (5, "s", "failed"),
    ]
    runs = [
        dict(
            id=row_id, dag_id="d", run_id=run_id, state=state, execution_date=time_at()
        )
        for row_id, run_id, state in run_states
    ]
    tasks_df = make_task_instances_df(
        spark,
        dict(run_id="r", state="running"),
        dict(run_id="r", end_date=time_at()),
        dict(state="failed"),
    )
    assert collect_sorted_rows(
        run_history.compute_state_distribution(table(spark, "dag_runs", runs), tasks_df)
    ) == [
        ("run", ONE, "failed", 3, 75.0),
        ("run", ONE, "success", 1, 25.0),
        ("task", ONE, "success", 1, 100.0),
        ("task", None, "failed", 1, 100.0),
    ]


def test_pool_saturation_counts_unfinished_tasks(spark):
    started_task = dict(
        run_id="r", queued_dttm=time_at(), start_date=time_at(minutes=15)
    )
    tasks_df = make_task_instances_df(
        spark,
        started_task | dict(state="running"),
        started_task | dict(end_date=time_at(minutes=45)),
        dict(state="running", start_date=time_at(minutes=30)),
        dict(state="scheduled", queued_dttm=time_at(minutes=90)),
        dict(state="skipped", queued_dttm=time_at()),
    )
    pool_load_df = run_history.compute_pool_load(tasks_df, now=time_at(hours=2))
    pools_df = table(
        spark,
        "pools",
        [
            dict(entry_id=n, pool="default_pool", slots=slots)
            for n, slots in enumerate((9, 2))
        ],
    )
    assert collect_sorted_rows(
        run_history.compute_pool_saturation(pool_load_df, pools_df)
    ) == [
        ("default_pool", time_at(), 1.0, 2, 0.25, 1, 2, 50.0, True),
        ("default_pool", time_at(hours=1), 1.0, 1, 0.5, 1, 2, 50.0, False),
    ]


def test_integrity_check_flags_invalid_dags(spark):
    dags = [
        make_dag("cycle", ("a", "b"), ("b", "a")),
        make_dag(
            "fine", ("b", "a"), ("a",), ("alone",), schedule_interval="@quarterly"
        ),
        make_dag("nameless", ("a",), (None, "a")),
        make_dag("repeat", ("a",), ("b", "a"), ("a", "b")),
        make_dag("schedule", schedule_interval="61 * * * *"),
        make_dag("unknown", ("a", "ghost")),
    ]
    issue_columns = (
        "missing_ids",
        "repeated_ids",
        "unknown_upstreams",
        "tasks_on_cycles",
        "isolated_tasks",
    )
    assert collect_sorted_rows(
        workflows.check_integrity(table(spark, "dags", dags)),
        "dag_id",
        *issue_columns,
        "sound",
    ) == [
        ("cycle", 0, 0, 0, 2, 0, False),
        ("fine", 0, 0, 0, 0, 1, True),
        ("nameless", 1, 0, 0, 0, 0, False),
        ("repeat", 0, 1, 0, 2, 0, False),
        ("schedule", 0, 0, 0, 0, 0, False),
        ("unknown", 0, 0, 1, 0, 0, False),
    ]


def test_most_frequent_issues_breaks_ties_by_text_and_skips_blank_or_unknown_issues(
    spark,
):
    issue_pairs = (
        [("info", "b")] * 2
        + [("warnings", "a"), ("errors", "z")]
        + [("errors", ""), ("fatal", "x")] * 3
    )
    issues = [
        dict(severity=severity, message=message) for severity, message in issue_pairs
    ]
    top_issues_df = workflows.most_frequent_issues(
        table(spark, "dags", [dict(dag_id="d", issues=issues)]), 2
    )
    assert collect_sorted_rows(top_issues_df) == [
        (1, "info: b", 2),
        (2, "errors: z", 1),
    ]


def test_tied_paths_are_all_critical_and_other_tasks_have_slack(spark):
    diamond_dag = make_dag(
        "d",
        ("end", "x", "y", "z", "ghost"),
        ("x", "go"),
        ("y", "go"),
        ("z", "go"),
        ("go",),
        ("idle",),
    )
    durations = [
        ("go", 1.0),
        ("x", 5.0),
        ("y", 2.0),
        ("y", 5.0),
        ("z", 1.5),
        ("end", -3.0),
        ("stranger", 99.0),
    ]
    rows = [
        dict(run_id="r", task_id=task_id, duration=seconds)
        for task_id, seconds in durations
    ]
    history_df = make_task_instances_df(
        spark, *rows, dict(dag_id="loop"), dict(dag_id="unknown")
    )
    paths_df = graphs.find_critical_paths(
        history_df, table(spark, "dags", [diamond_dag, make_dag("loop", ("t", "t"))])
    )
    assert collect_sorted_rows(paths_df.drop("dag_id", "run_id")) == [
        ("end", 0.0, 6.0, 6.0, 0.0, True),
        ("go", 1.0, 1.0, 6.0, 0.0, True),
        ("idle", 0.0, 0.0, 6.0, 6.0, False),
        ("x", 5.0, 6.0, 6.0, 0.0, True),
        ("y", 5.0, 6.0, 6.0, 0.0, True),
        ("z", 1.5, 2.5, 6.0, 3.5, False),
    ]


def test_period_growth_requires_revenue_in_previous_period(spark):
    bookings = [(1, "n", 100.0, 40.0), (2, "n", 150.0, math.nan), (2, None, 50.0, 0.0)]
    bookings += [(4, "n", None, 5.0), (5, "n", 8.0, 0.0)]
    rows = [
        dict(data_date=date(2024, month, 9), region=region, revenue=r, cost=c)
        for month, region, r, c in bookings
    ]
    monthly_df = reports.period_growth(table(spark, "etl_source", rows)).filter(
        "grain = 'month'"
    )
    actual = collect_sorted_rows(
        monthly_df, "period_start", "region", "profit_margin", "share_pct", "growth_pct"
    )
    assert [row[1:] for row in actual] == [
        ("n", 0.6, 100.0, None),
        ("n", 1.0, 75.0, 50.0),
        (None, 1.0, 25.0, None),
        ("n", None, None, None),
        ("n", 1.0, 100.0, None),
    ]


def test_variable_drift_flags_missing_or_different_values_and_ignores_placeholders(
    spark,
):
    entries = [
        ("common", "same", "${ENV}"),
        ("common", "odd", "1"),
        ("qa_only", "odd", "2"),
    ]
    entries += [
        ("dev_only", "lone", None),
        ("prod_only", "top", "hidden"),
        (None, "top", "wins"),
    ]
    rows = [
        dict(entry_id=n, section=section, var_key=key, val=val)
        for n, (section, key, val) in enumerate(entries)
    ]
    assert collect_sorted_rows(
        detect_variable_drift(table(spark, "variable_defs", rows))
    ) == [
        ("lone", "None", None, None, "missing"),
        ("odd", "1", "2", "1", "different"),
    ]


def test_nearest_and_latest_backups_break_ties_by_time_and_name(spark):
    prefixes = [
        "b_20240301_230000",
        "a_20240301_235959",
        "d_20240305_000000",
        "c_20240305_000000",
        "e_20240230_000000",
    ]
    manifest_names = [f"backups/north/{prefix}_manifest.json" for prefix in prefixes]
    backups_df = backups.parse_backup_names(
        bucket(spark, dict.fromkeys(manifest_names, "{}"))
    )
    assert collect_sorted_rows(backups.get_latest_backups(backups_df)) == [
        ("north", manifest_names[3], time_at(days=4), 4)
    ]
    nearest_rows = collect_sorted_rows(
        backups.find_nearest_backups(backups_df, date(2024, 2, 29), date(2024, 3, 6))
    )
    expected = [(0, 1), (0, 0), (0, -1), (0, -2), (3, 1), (3, 0), (3, -1)]
    assert [(manifest_names.index(row[2]), row[4]) for row in nearest_rows] == expected
