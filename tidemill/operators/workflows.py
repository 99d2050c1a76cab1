"""Validate workflow definitions and summarize their issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.values import is_null_or_empty, is_true, percent_of
from tidemill.operators.frames import all_of, top_n_rows, union_all
from tidemill.operators.graphs import explode_tasks, get_dependency_edges, find_cycles

# Task id constraints.
FORBIDDEN_CHARACTERS = " &?!.,:;"
MAX_ID_LENGTH = 250

# Schedule presets, and the inclusive (min, max) range of each of the five cron fields.
SCHEDULE_PRESETS = (
    "@once",
    "@continuous",
    "@hourly",
    "@daily",
    "@midnight",
    "@weekly",
    "@monthly",
    "@quarterly",
    "@yearly",
    "@annually",
)
_CRON_RANGES = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7))

# Maps each issue severity to the name of its count column.
SEVERITIES = {"errors": "errors", "warnings": "warnings", "info": "infos"}


def check_tasks(dags: DataFrame) -> DataFrame:
    """Return one row per workflow, task id and ``finding``: a malformed or duplicate id, or an unknown upstream."""
    task_id = F.col("task_id")

    def build_finding(
        name: str, condition: Column, detail: str | None = None
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(name).alias("finding"),
                F.lit(detail).cast("string").alias("detail"),
            ),
        )

    findings = F.array(
        build_finding("missing_id", is_null_or_empty(task_id)),
        *[
            build_finding("bad_character", task_id.contains(character), character)
            for character in FORBIDDEN_CHARACTERS
        ],
        build_finding("leading_underscore", task_id.startswith("_")),
        build_finding("too_long", F.length(task_id) > MAX_ID_LENGTH),
        build_finding("repeated_id", task_id.isNotNull() & (F.col("count") > 1)),
    )
    id_counts_df = explode_tasks(dags).groupBy("dag_id", "task_id").count()
    unknown_upstreams_df = get_dependency_edges(dags).join(
        id_counts_df.withColumnRenamed("task_id", "upstream"),
        ["dag_id", "upstream"],
        "left_anti",
    )
    return id_counts_df.select(
        "dag_id", "task_id", F.inline(F.array_compact(findings))
    ).union(
        unknown_upstreams_df.select(
            "dag_id", "task_id", F.lit("unknown_upstream"), "upstream"
        )
    )


def is_valid_schedule(schedule: Column) -> Column:
    """Return whether a schedule passes basic validation. Null means on demand and is valid.

    Rejects unknown presets, fewer than five cron fields, out-of-range numbers and a step of 0. Other terms, such as
    names and scheduler-specific extensions, are left for the scheduler to validate.
    """
    fields = F.regexp_extract_all(schedule, F.lit(r"\S+"), 0)

    def is_valid_field(index: int, min_value: int, max_value: int) -> Column:
        def is_valid_term(term: Column) -> Column:
            endpoints = F.split(F.substring_index(term, "/", 1), "-")
            is_out_of_range = F.exists(
                endpoints,
                lambda x: x.rlike("^[0-9]+$")
                & ~x.try_cast("double").between(min_value, max_value),
            )
            return (term != "") & ~is_out_of_range & ~term.rlike("/0*$")

        return F.forall(F.split(F.get(fields, index), ","), is_valid_term)

    all_fields_valid = all_of(
        is_valid_field(index, *bounds) for index, bounds in enumerate(_CRON_RANGES)
    )
    return (
        schedule.isNull()
        | F.trim(schedule).isin(*SCHEDULE_PRESETS)
        | (F.size(fields) > 5)
        | is_true(all_fields_valid)
    )


def check_integrity(dags: DataFrame) -> DataFrame:
    """Return one row per workflow with its validation results and a ``sound`` flag indicating it can be deployed.

    An invalid schedule, missing or duplicate ids, unknown upstreams and cycles fail validation. Having no tasks, no
    tags or isolated tasks is reported for information only.
    """
    tasks_df = (
        explode_tasks(dags)
        .filter(F.col("task_id").isNotNull())
        .select("dag_id", "task_id")
        .distinct()
    )
    linked_tasks_df = get_dependency_edges(dags).select(
        "dag_id", F.explode(F.array("upstream", "task_id")).alias("task_id")
    )
    finding_dfs = [
        check_tasks(dags),
        find_cycles(dags).withColumn("finding", F.lit("on_cycle")),
        tasks_df.withColumn("finding", F.lit("defined")),
        tasks_df.join(linked_tasks_df, ["dag_id", "task_id"], "left_anti").withColumn(
            "finding", F.lit("isolated")
        ),
    ]
    error_findings = {
        "repeated_ids": "repeated_id",
        "unknown_upstreams": "unknown_upstream",
        "tasks_on_cycles": "on_cycle",
    }
    findings_by_column = {
        "task_count": "defined",
        "isolated_tasks": "isolated",
    } | error_findings
    count_exprs = [
        F.count_if(F.col("finding") == finding).alias(name)
        for name, finding in findings_by_column.items()
    ]
    tasks_without_id = F.filter(
        "tasks", lambda task: task.isNotNull() & is_null_or_empty(task["task_id"])
    )
    workflows_df = dags.select(
        "dag_id",
        is_valid_schedule(F.col("schedule_interval")).alias("schedule_valid"),
        is_true(F.array_size(F.array_compact("tags")) > 0).alias("has_tags"),
        F.zeroifnull(F.array_size(tasks_without_id))
        .cast("bigint")
        .alias("missing_ids"),
    )
    checked_df = workflows_df.join(
        union_all(finding_dfs).groupBy("dag_id").agg(*count_exprs), "dag_id", "left"
    ).fillna(0)
    has_no_errors = all_of(
        F.col(name) == 0 for name in ["missing_ids", *error_findings]
    )
    return checked_df.withColumn("sound", F.col("schedule_valid") & has_no_errors)


def _explode_issues(dags: DataFrame) -> DataFrame:
    return dags.select("dag_id", F.inline("issues")).filter(
        F.col("severity").isin(*SEVERITIES)
    )


def summarize_issues(dags: DataFrame) -> DataFrame:
    """Count issues by severity and passed and failed workflows, per category and overall (null category).

    The category is the issue's component up to the first dot. A workflow fails on any issue of severity "errors".
    """
    category = F.coalesce(
        F.substring_index("component", ".", 1), F.lit("unknown")
    ).alias("category")
    count_exprs = [
        F.count_if(F.col("severity") == severity).alias(name)
        for severity, name in SEVERITIES.items()
    ]
    category_counts_df = (
        _explode_issues(dags).groupBy("dag_id", category).agg(*count_exprs)
    )

    def count_issues(severity: str) -> Column:
        return F.coalesce(
            F.array_size(
                F.filter("issues", lambda issue: issue["severity"] == severity)
            ),
            F.lit(0),
        )

    workflow_counts_df = dags.select(
        *[count_issues(severity).alias(name) for severity, name in SEVERITIES.items()]
    )
    total_exprs = [
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in SEVERITIES.values()
        ],
        F.count("*").alias("workflows"),
        F.count_if(F.col("errors") == 0).alias("passed"),
        F.count_if(F.col("errors") > 0).alias("failed"),
    ]
    summary_df = (
        category_counts_df.groupBy("category")
        .agg(*total_exprs)
        .unionByName(workflow_counts_df.agg(*total_exprs), allowMissingColumns=True)
    )
    return summary_df.withColumn(
        "pass_pct",
        F.coalesce(percent_of(F.col("passed"), F.col("workflows")), F.lit(0.0)),
    )


def most_frequent_issues(dags: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most frequent (severity, message) pairs."""
    issue = F.concat_ws(": ", "severity", "message").alias("issue")
    counts_df = (
        _explode_issues(dags)
        .filter(F.col("message") != "")
        .groupBy(issue)
        .agg(F.count("*").alias("occurrences"))
    )
    return top_n_rows(
        counts_df, [F.desc("occurrences"), F.asc("issue")], limit, "issue_rank"
    )
