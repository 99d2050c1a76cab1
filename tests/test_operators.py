"""Test the operators that split skewed keys against pure Python reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, time_at, collect_sorted_rows, table
from tidemill.operators import graphs, workflows
from tidemill.operators.frames import create_summary_df
from tidemill.operators.occupancy import compute_occupancy
from tidemill.operators.ordering import forward_fill, id_block_order, asof_join_next
from tidemill.operators.quantiles import exact_median, histogram
from tidemill.scratch import IntermediateResults

pytestmark = pytest.mark.usefixtures("many_small_pieces")

# Most rows share one hot key, and null is treated as a valid key.
SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "", None]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_forward_fill_crosses_block_boundaries(spark):
    rng = random.Random(1)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 19, 42, 63)
        for _ in range(80)
    }
    rows = [
        (rng.choice(SKEWED_KEYS), row_id, rng.choice([None, rng.randrange(99)]))
        for row_id in ids
    ]
    expected = []
    for key, group_rows in group_by_key(rows).items():
        last_value = None
        for row_id, value in sorted(group_rows):
            expected.append((key, row_id, value, last_value))
            last_value = last_value if value is None else value
    df = create_summary_df(spark, rows, "key string, id long, value int")
    assert_same_rows(
        collect_sorted_rows(
            forward_fill(
                df, ["key"], id_block_order(F.col("id")), F.col("value"), "last"
            )
        ),
        expected,
    )


def test_asof_join_next_is_strict_and_unbounded(spark):
    rng = random.Random(2)
    probes, events = (
        [
            (rng.choice(SKEWED_KEYS), time_at(minutes=20 * rng.randrange(60)))
            for _ in range(60)
        ]
        for _ in range(2)
    )
    expected = [
        (
            key,
            probe_ts,
            min(
                (
                    event_ts
                    for event_key, event_ts in events
                    if event_key == key and event_ts > probe_ts
                ),
                default=None,
            ),
        )
        for key, probe_ts in probes
    ]
    input_dfs = [
        create_summary_df(spark, rows, "key string, time timestamp")
        for rows in (probes, [*events, ("a", None)])
    ]
    assert_same_rows(
        collect_sorted_rows(
            asof_join_next(*input_dfs, ["key"], "time", "time", "next")
        ),
        expected,
    )


@pytest.mark.parametrize("sortable", [1_000_000, 4])
def test_exact_median(spark, sortable):
    rng = random.Random(5)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(501)],
        "heavy tail": [rng.paretovariate(0.4) for _ in range(500)],
        "two clumps": [
            center + rng.random() * 1e-9 for center in (-1e3, 1e3) for _ in range(50)
        ],
        "huge range": [-1.7e308, -1e308, 1e307, 1e308, 1.7e308],
        "repeats": [float(rng.randrange(3)) for _ in range(100)],
        "single": [4.0],
    }
    df = create_summary_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    with IntermediateResults(spark) as intermediates:
        medians_df = exact_median(
            histogram(df, ["key"], F.col("v")),
            ["key"],
            "median",
            intermediates,
            sortable,
        )
        assert dict(collect_sorted_rows(medians_df)) == {
            key: statistics.median(values) for key, values in groups.items()
        }


def test_occupancy_matches_per_second_counts(spark):
    rng = random.Random(9)
    intervals = [
        (
            rng.choice(SKEWED_KEYS),
            start_second := rng.randrange(400),
            start_second + rng.choice([-1, 0, 1, 5, 10, 45]),
        )
        for _ in range(80)
    ]
    expected = []
    for key, key_intervals in group_by_key(intervals).items():
        for window_start in range(0, 500, 10):
            active_counts = [
                sum(start <= second < end for start, end in key_intervals)
                for second in range(window_start, window_start + 10)
            ]
            expected += (
                [
                    (
                        key,
                        time_at(window_start),
                        sum(active_counts) / 10,
                        max(active_counts),
                    )
                ]
                if any(active_counts)
                else []
            )
    df = create_summary_df(
        spark,
        [(key, time_at(start), time_at(end)) for key, start, end in intervals],
        "key string, a timestamp, b timestamp",
    )
    assert_same_rows(
        collect_sorted_rows(compute_occupancy(df, ["key"], "a", "b", 10)), expected
    )


def random_dags(rng: random.Random) -> dict[str, list]:
    task_ids = ["", "A", *"abcdefg"]

    def make_task() -> dict:
        upstream = rng.choices([*task_ids, "unknown", None], k=rng.randrange(4))
        return dict(task_id=rng.choice([*task_ids, None]), upstream=upstream or None)

    return {
        f"w{n}": [None, *(make_task() for _ in range(rng.randrange(14)))]
        for n in range(60)
    }


def get_dag_edges(tasks: list) -> set[tuple[str, str]]:
    edges = {
        (upstream_id, task["task_id"])
        for task in tasks
        if task
        for upstream_id in task["upstream"] or ()
    }
    return {edge for edge in edges if None not in edge}


def test_cycles_match_transitive_closure(spark):
    tasks_by_dag = random_dags(random.Random(7))
    expected = []
    for dag_id, tasks in tasks_by_dag.items():
        closure = get_dag_edges(tasks)
        for _ in range(4):
            closure |= {(a, d) for a, b in closure for c, d in closure if b == c}
        components = {
            a: {b for x, b in closure if x == a and (b, a) in closure}
            for a, _ in closure
        }
        expected += [
            (dag_id, task_id, min(component), len(component))
            for task_id, component in components.items()
            if component
        ]
    ring_tasks = [
        dict(task_id=f"t{n}", upstream=[f"t{(n + 1) % 5000}"]) for n in range(5000)
    ]
    expected += [("ring", task["task_id"], "t0", 5000) for task in ring_tasks]
    dags_df = table(
        spark,
        "dags",
        [
            dict(dag_id=d, tasks=t)
            for d, t in (tasks_by_dag | {"ring": ring_tasks, "none": None}).items()
        ],
    )
    assert_same_rows(collect_sorted_rows(graphs.find_cycles(dags_df)), expected)


def test_root_causes_match_breadth_first_search(spark):
    rng = random.Random(8)
    tasks_by_dag, instances, expected = random_dags(rng), [], []
    for dag_id, tasks in tasks_by_dag.items():
        for run_id in ("first", "second"):
            state_choices = ["failed", "success", None, *["upstream_failed"] * 4]
            task_states = [
                (
                    rng.choice(["unknown", "", "A", *"abcdefg"]),
                    rng.choice(state_choices),
                )
                for _ in range(16)
            ]
            instances += [
                dict(dag_id=dag_id, run_id=run_id, task_id=task_id, state=state)
                for task_id, state in task_states
            ]
            failed = {task_id for task_id, state in task_states if state == "failed"}
            upstream_failed = {
                task_id for task_id, state in task_states if state == "upstream_failed"
            } - failed
            for root in failed:
                visited = {root}
                for hops in range(1, 11):
                    frontier = {
                        dst
                        for src, dst in get_dag_edges(tasks)
                        if src in visited and dst in upstream_failed
                    } - visited
                    expected += [
                        (dag_id, run_id, task_id, root, hops) for task_id in frontier
                    ]
                    visited |= frontier
    dags_df = table(
        spark,
        "dags",
        [dict(dag_id=dag_id, tasks=tasks) for dag_id, tasks in tasks_by_dag.items()],
    )
    assert max(row[4] for row in expected) > 2
    assert_same_rows(
        collect_sorted_rows(
            graphs.find_root_causes(table(spark, "task_instances", instances), dags_df)
        ),
        expected,
    )


def test_check_tasks_reports_validation_issues(spark):
    tasks = [
        None,
        dict(task_id="_a b!", upstream=["é", "gone", "gone", None]),
        dict(task_id="é"),
        dict(task_id="é"),
    ]
    tasks += [
        dict(task_id=None, upstream=["gone"]),
        dict(task_id=None),
        dict(task_id="🚚" * 250),
        dict(task_id="x" * 251),
    ]
    assert collect_sorted_rows(
        workflows.check_tasks(
            table(spark, "dags", [dict(dag_id="w", tasks=tasks)])
        ).drop("dag_id")
    ) == [
        ("_a b!", "bad_character", " "),
        ("_a b!", "bad_character", "!"),
        ("_a b!", "leading_underscore", None),
        ("_a b!", "unknown_upstream", "gone"),
        ("x" * 251, "too_long", None),
        ("é", "repeated_id", None),
        (None, "missing_id", None),
        (None, "unknown_upstream", "gone"),
    ]


def test_is_valid_schedule(spark):
    valid = [
        None,
        "@daily",
        "0 */6 * * *",
        "0,30 8-17/2 L Jan-MAR mon-fri",
        " 59 23 31 12 7 ",
    ]
    valid += [
        "@annually",
        "@quarterly",
        "0 0 * * 1#2",
        ",".join(["5"] * 5_000) + " * * * *",
    ]
    invalid = [
        "",
        "@sometimes",
        "* * * *",
        "60 * * * *",
        "* 24 * * *",
        "* * 0 * *",
        "* * * 13 *",
        "*/0 * * * *",
    ]
    schedules_df = create_summary_df(
        spark, [(text,) for text in valid + invalid], "text string"
    )
    assert {
        text
        for (text,) in collect_sorted_rows(
            schedules_df.filter(workflows.is_valid_schedule(F.col("text")))
        )
    } == set(valid)


def test_summarize_issues_returns_total_row_for_empty_input(spark):
    assert collect_sorted_rows(
        workflows.summarize_issues(table(spark, "dags", []))
    ) == [(None, 0, 0, 0, 0, 0, 0, 0.0)]
