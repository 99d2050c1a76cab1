"""Cycle detection, root cause analysis and critical paths for workflow task graphs.

Each workflow's graph is stored in a single row, so it fits in one Spark task, while the number of workflows and runs
is unbounded. Spark distributes those and prunes each graph to the relevant edges, then a linear-time search runs on it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.values import evaluate_once, is_finite
from tidemill.operators.scans import rows_from

Edges = Iterable[tuple[str, str]]


def explode_tasks(dags: DataFrame) -> DataFrame:
    """Return one row per non-null element of ``tasks``: dag_id, position, task_id, operator and upstream."""
    exploded = dags.select("dag_id", F.posexplode("tasks").alias("position", "task"))
    return exploded.filter(F.col("task").isNotNull()).select(
        "dag_id", "position", "task.*"
    )


def get_dependency_edges(dags: DataFrame) -> DataFrame:
    """Return one row per distinct dependency: dag_id, the ``upstream`` task and the downstream ``task_id``."""
    edges = explode_tasks(dags).select(
        "dag_id", F.explode("upstream").alias("upstream"), "task_id"
    )
    return edges.filter(F.col("upstream").isNotNull()).distinct()


def find_cycles(dags: DataFrame) -> DataFrame:
    """Return the tasks that are in a cycle. ``cycle_id`` is the lowest task ID in their strongly connected component.

    Most workflows already list their tasks in topological order. These cannot contain a cycle and are skipped.
    """

    def has_forward_reference(task: Column) -> Column:
        position = F.array_position("ids", task["task_id"])
        return F.exists(
            task["upstream"], lambda name: F.array_position("ids", name) >= position
        )

    candidates = dags.withColumn("ids", evaluate_once(F.col("tasks.task_id"))).filter(
        F.exists("tasks", has_forward_reference)
    )
    members = rows_from(
        _find_cycle_members,
        "task_id string, cycle_id string, cycle_size bigint",
        F.col("tasks"),
    )
    return candidates.select("dag_id", F.inline(members))


def find_critical_paths(instances: DataFrame, dags: DataFrame) -> DataFrame:
    """Compute each task's earliest finish time and ``slack`` (how long it can slip without extending the run) per run.

    A task's duration is its longest recorded duration, or zero if it has none. Tasks with zero slack are ``critical``.
    Cyclic workflows produce no rows. Each graph is topologically sorted once, and its runs are processed in the JVM.
    """
    steps = rows_from(
        _topological_sort,
        "task_id string, before array<int>, after array<int>",
        F.col("tasks"),
    )
    workflows = dags.select("dag_id", steps.alias("steps"))
    valid_duration = F.when(
        is_finite(F.col("duration")) & (F.col("duration") >= 0), F.col("duration")
    )
    durations = instances.groupBy("dag_id", "run_id", "task_id").agg(
        F.max(valid_duration).alias("duration")
    )
    defined_tasks = dags.select(
        "dag_id", F.explode(F.array_distinct("tasks.task_id")).alias("task_id")
    )
    durations = durations.join(
        defined_tasks.withColumn("defined", F.lit(True)), ["dag_id", "task_id"], "left"
    )
    # Collect only tasks defined in the workflow, so a run's row is no larger than its workflow's.
    duration_map = F.map_from_entries(
        F.collect_list(F.when(F.col("defined"), F.struct("task_id", "duration")))
    )
    runs = durations.groupBy("dag_id", "run_id").agg(duration_map.alias("recorded"))

    def scan_steps(steps: Column, func: Callable[[Column, Column], Column]) -> Column:
        """Build an array by applying ``func`` to each step and the results for the preceding steps."""
        initial = F.array().cast("array<double>")
        return evaluate_once(
            F.aggregate(
                steps, initial, lambda acc, step: F.array_append(acc, func(step, acc))
            )
        )

    def get_duration(step: Column) -> Column:
        return F.coalesce(F.try_element_at("recorded", step["task_id"]), F.lit(0.0))

    def get_start(step: Column, finishes: Column) -> Column:
        return F.coalesce(
            F.array_max(F.transform(step["before"], lambda i: finishes[i])), F.lit(0.0)
        )

    def get_slack(step: Column, later_slacks: Column) -> Column:
        """Return the minimum, over all successors, of the gap until the successor starts plus its own slack."""
        last = F.size("steps") - 1
        finishes = F.col("finishes")
        finish = finishes[last - F.size(later_slacks)]
        edge_slacks = F.transform(
            step["after"],
            lambda i: F.col("starts")[i] - finish + later_slacks[last - i],
        )
        return F.coalesce(F.array_min(edge_slacks), F.col("run_length") - finish)

    scheduled = (
        runs.join(workflows, "dag_id")
        .withColumn(
            "finishes",
            scan_steps(
                F.col("steps"),
                lambda step, acc: get_start(step, acc) + get_duration(step),
            ),
        )
        .withColumn(
            "starts",
            evaluate_once(
                F.transform("steps", lambda step: get_start(step, F.col("finishes")))
            ),
        )
        .withColumn("run_length", F.array_max("finishes"))
        .withColumn("slacks", scan_steps(F.reverse("steps"), get_slack))
        .select("*", F.posexplode("steps").alias("at", "step"))
    )
    slack = F.round(F.element_at("slacks", -1 - F.col("at")), 6)
    return scheduled.select(
        "dag_id",
        "run_id",
        "step.task_id",
        get_duration(F.col("step")).alias("duration"),
        F.round(F.col("finishes")[F.col("at")], 6).alias("earliest_finish"),
        F.round("run_length", 6).alias("run_length"),
        slack.alias("slack"),
        (slack == 0).alias("critical"),
    )


def find_root_causes(instances: DataFrame, dags: DataFrame) -> DataFrame:
    """For each run's blocked tasks, find the failed tasks that reach them via blocked tasks, with the minimum hops."""
    failures = (
        instances.filter(F.col("state").isin("failed", "upstream_failed"))
        .groupBy("dag_id", "run_id", "task_id")
        .agg(F.bool_or(F.col("state") == "failed").alias("failed"))
    )
    blocked_edges = (
        failures.filter(~F.col("failed"))
        .drop("failed")
        .join(get_dependency_edges(dags), ["dag_id", "task_id"])
    )
    failure_edges = blocked_edges.join(
        failures.withColumnRenamed("task_id", "upstream"),
        ["dag_id", "run_id", "upstream"],
    )
    # Safe to collect: a run's failure edges are a subset of its workflow's edges, which fit in one row.
    runs = failure_edges.groupBy("dag_id", "run_id").agg(
        F.collect_list(F.array("upstream", "task_id")).alias("edges"),
        F.collect_set(F.when(F.col("failed"), F.col("upstream"))).alias("roots"),
    )
    causes = rows_from(
        _shortest_paths,
        "task_id string, root_task_id string, hops int",
        F.col("edges"),
        F.col("roots"),
    )
    return runs.select("dag_id", "run_id", F.inline(causes))


def _build_adjacency_list(edges: Edges) -> dict[str, list[str]]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def _bfs_distances(
    start: str, adjacency: dict[str, list[str]], excluded: set[str]
) -> dict[str, int]:
    """Return hop counts from ``start`` using a breadth-first search that skips ``excluded`` tasks."""
    hops, queue = {start: 0}, [start]
    for task in queue:
        for target in adjacency[task]:
            if target not in hops and target not in excluded:
                hops[target] = hops[task] + 1
                queue.append(target)
    return hops


def _shortest_paths(
    edges: Edges, roots: Iterable[str]
) -> Iterator[tuple[str, str, int]]:
    """Yield every task reachable from each root, with the length of the shortest path."""
    successors = _build_adjacency_list(edges)
    for root in roots:
        yield from (
            (task, root, hops)
            for task, hops in _bfs_distances(root, successors, set()).items()
            if hops
        )


def _topological_sort(
    tasks: list[dict | None] | None,
) -> list[tuple[str, list[int], list[int]]]:
    """Return the tasks in topological order, each with the indices of its predecessors and successors."""
    valid_tasks = [task for task in tasks or () if task and task["task_id"] is not None]
    predecessors: dict[str, set[str]] = {task["task_id"]: set() for task in valid_tasks}
    for task in valid_tasks:
        predecessors[task["task_id"]].update(
            name for name in task["upstream"] or () if name in predecessors
        )
    try:
        indices = {
            task: i
            for i, task in enumerate(TopologicalSorter(predecessors).static_order())
        }
    except CycleError:
        return []
    successors = _build_adjacency_list(
        (name, task) for task in indices for name in predecessors[task]
    )
    return [
        (
            task,
            *(
                [indices[name] for name in adj[task]]
                for adj in (predecessors, successors)
            ),
        )
        for task in indices
    ]


def _find_cycle_members(
    tasks: list[dict | None] | None,
) -> Iterator[tuple[str, str, int]]:
    """Yield the members of each strongly connected component that contains a cycle, using Kosaraju's algorithm."""
    valid_tasks = [task for task in tasks or () if task and task["task_id"] is not None]
    edges = [
        (name, task["task_id"])
        for task in valid_tasks
        for name in task["upstream"] or ()
        if name is not None
    ]
    successors = _build_adjacency_list(edges)
    predecessors = _build_adjacency_list((target, source) for source, target in edges)
    postorder, visited = [], set()
    stack = [(None, iter(list(successors)))]
    while stack:
        task, targets = stack[-1]
        target = next((name for name in targets if name not in visited), None)
        if target is not None:
            visited.add(target)
            stack.append((target, iter(successors[target])))
        else:
            stack.pop()
            postorder.append(task)
    assigned: set[str] = set()
    for task in reversed(postorder[:-1]):
        if task not in assigned:
            component = _bfs_distances(task, predecessors, assigned)
            assigned.update(component)
            if len(component) > 1 or task in successors[task]:
                cycle_id = min(component)
                yield from ((member, cycle_id, len(component)) for member in component)
