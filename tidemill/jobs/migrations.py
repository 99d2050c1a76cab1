"""Run history maintenance: schema migrations, migration to a store with constraints, and purging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.errors import ConstraintViolation
from tidemill.operators.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    validate_inserts,
    plan_cascade_delete,
    get_remaining_rows,
)
from tidemill.operators.frames import create_summary_df, union_all
from tidemill.scratch import IntermediateResults, materialize
from tidemill.session import run_concurrently
from tidemill.sources.tables import Namespace

RUN_KEY = ("dag_id", "run_id")
TASK_INSTANCE_KEY = ("dag_id", "run_id", "task_id")

HISTORY_UNIQUE_KEYS = (
    Unique("instance_key", "task_instances", TASK_INSTANCE_KEY),
    Unique("run_id_unique", "dag_runs", RUN_KEY),
    Unique("run_date_unique", "dag_runs", ("dag_id", "execution_date")),
    NotNull("run_id_not_null", "dag_runs", "run_id", report_by=("dag_id",)),
    NotNull("run_type_not_null", "dag_runs", "run_type", report_by=("dag_id",)),
)

HISTORY_FOREIGN_KEYS = (
    ForeignKey("run_to_dag", "dag_runs", "dags", ("dag_id",)),
    ForeignKey("instance_to_dag", "task_instances", "dags", ("dag_id",)),
    ForeignKey("instance_to_run", "task_instances", "dag_runs", RUN_KEY),
    ForeignKey(
        "event_to_instance",
        "task_events",
        "task_instances",
        TASK_INSTANCE_KEY,
        on_delete="set null",
    ),
)

VERSION_TABLE = "schema_version"
INITIAL_VERSION = 1


@dataclass(frozen=True)
class NewColumn:
    """A column to add. Existing rows are backfilled from the SQL expression ``fill``, or else from ``default``.

    A ``required`` column must not contain nulls after the backfill.
    """

    name: str
    data_type: str
    default: str | None = None
    fill: str | None = None
    required: bool = False

    def values(self) -> Column:
        metadata = {"CURRENT_DEFAULT": self.default} if self.default else {}
        return (
            F.expr(self.fill or self.default or "NULL")
            .cast(self.data_type)
            .alias(self.name, metadata=metadata)
        )


@dataclass(frozen=True)
class SchemaChange:
    """The columns that ``version`` adds to each table, relative to the previous version."""

    version: int
    added: Mapping[str, Sequence[NewColumn]]


ADD_DATA_INTERVALS = SchemaChange(
    2,
    {
        "dag_runs": (
            NewColumn("data_interval_start", "timestamp"),
            NewColumn("data_interval_end", "timestamp"),
            NewColumn(
                "logical_date", "timestamp", fill="execution_date", required=True
            ),
        ),
        "task_instances": (
            NewColumn("map_index", "int", default="-1"),
            NewColumn("operator", "string"),
            NewColumn("pool_slots", "int", default="1"),
        ),
    },
)


def get_schema_version(store: Namespace) -> int:
    """Return the current schema version of the store's tables."""
    version_table = store.table(VERSION_TABLE)
    return (
        version_table.read().first().version
        if version_table.exists()
        else INITIAL_VERSION
    )


def _needs_migration(store: Namespace, from_version: int, to_version: int) -> bool:
    current_version = get_schema_version(store)
    if current_version not in (from_version, to_version):
        raise ValueError(
            f"{store.name} is at version {current_version}, so it cannot go from {from_version} to {to_version}"
        )
    return current_version == from_version


def _build_version_table(store: Namespace, version: int) -> dict[str, DataFrame]:
    return {VERSION_TABLE: create_summary_df(store.spark, [(version,)], "version int")}


def upgrade(store: Namespace, change: SchemaChange = ADD_DATA_INTERVALS) -> None:
    """Add the columns in ``change``. Nothing is published until all tables are staged and validated.

    The version is recorded last and existing columns are skipped, so an interrupted upgrade can be rerun.
    """
    if not _needs_migration(store, change.version - 1, change.version):
        return
    upgraded_dfs = {}
    for name, columns in change.added.items():
        df = store.table(name).read()
        upgraded_dfs[name] = df.select(
            "*",
            *[column.values() for column in columns if column.name not in df.columns],
        )
    staged = store.stage_all(upgraded_dfs | _build_version_table(store, change.version))
    for name, columns in change.added.items():
        for column in columns:
            if (
                column.required
                and not staged[name].rows.filter(F.col(column.name).isNull()).isEmpty()
            ):
                raise ConstraintViolation(
                    f"{name}.{column.name} would hold nulls; the tables are unchanged"
                )
    store.publish_all(staged)


def downgrade(store: Namespace, change: SchemaChange = ADD_DATA_INTERVALS) -> None:
    """Drop the columns added by ``change``, keeping every row."""
    if _needs_migration(store, change.version, change.version - 1):
        added_columns = {
            name: [column.name for column in columns]
            for name, columns in change.added.items()
        }
        downgraded_dfs = {
            name: store.table(name).read().drop(*added_columns[name])
            for name in added_columns
        }
        store.replace_all(
            downgraded_dfs | _build_version_table(store, change.version - 1)
        )


def migrate_history(sources: Mapping[str, DataFrame], store: Namespace) -> DataFrame:
    """Copy the dags, dag_runs and task_instances that satisfy the constraints into ``store``, and reconcile row counts.

    Runs are deduplicated by keeping the lowest ID, and task instances by keeping the latest end date. Rejected
    rows go to ``<table>_refused`` with their ``reason`` and number of ``copies``.
    """
    is_valid = F.col("reason").isNull()
    latest_end_first = F.struct(
        F.isnull("end_date").alias("unfinished"),
        (-F.unix_micros("end_date")).alias("age"),
    )

    def get_rejected_rows(df: DataFrame) -> DataFrame:
        return (
            df.filter(~is_valid)
            .groupBy(*df.drop("copies").columns)
            .agg(F.sum("copies").alias("copies"))
        )

    with IntermediateResults(store.spark) as intermediates:
        runs_df = validate_inserts(
            sources["dag_runs"],
            sources["dags"],
            ["dag_id"],
            ["run_id", "run_type"],
            RUN_KEY,
            F.col("id"),
            intermediates,
        )
        instances_df = validate_inserts(
            sources["task_instances"],
            runs_df.filter(is_valid),
            RUN_KEY,
            [],
            TASK_INSTANCE_KEY,
            latest_end_first,
            intermediates,
        )
        validated_dfs = {"dag_runs": runs_df, "task_instances": instances_df}
        accepted_dfs = {
            name: df.filter(is_valid).drop("reason", "copies")
            for name, df in validated_dfs.items()
        }
        rejected_dfs = {
            f"{name}_refused": get_rejected_rows(df)
            for name, df in validated_dfs.items()
        }
        store.replace_all({"dags": sources["dags"]} | accepted_dfs | rejected_dfs)

    def reconcile_counts(name: str) -> DataFrame:
        labeled_dfs = [
            df.select(F.lit(reason).alias("reason"), F.lit(1).alias("copies"))
            for reason, df in (
                ("source", sources[name]),
                ("target", store.table(name).read()),
            )
        ]
        if name in validated_dfs:
            labeled_dfs.append(
                store.table(f"{name}_refused").read().select("reason", "copies")
            )
        totals = [
            F.coalesce(
                F.sum(F.when(F.col("reason") == reason, F.col("copies"))), F.lit(0)
            ).alias(f"{reason}_rows")
            for reason in ("source", "target", "orphan", "invalid", "duplicate")
        ]
        return union_all(labeled_dfs).agg(F.lit(name).alias("table_name"), *totals)

    reconciliation_df = union_all(map(reconcile_counts, ["dags", *validated_dfs]))
    return reconciliation_df.withColumn(
        "counts_match", F.col("source_rows") == F.col("target_rows")
    )


def purge(
    tables: Mapping[str, DataFrame],
    conditions: Mapping[str, Column],
    store: Namespace,
    foreign_keys: Sequence[ForeignKey] = HISTORY_FOREIGN_KEYS,
    report_by: str = "dag_id",
) -> DataFrame:
    """Delete rows matching ``conditions``, cascade via ``foreign_keys``, write the rest to ``store``, and return counts."""
    counts = [
        F.count_if(F.col("fate") == action).alias(f"{action}_rows")
        for action in ("kept", "deleted", "cleared")
    ]
    with IntermediateResults(store.spark) as intermediates:
        delete_plan = plan_cascade_delete(
            tables, conditions, foreign_keys, intermediates
        )
        labeled_dfs = (
            df.select(F.lit(name).alias("table_name"), report_by, "fate")
            for name, df in delete_plan.items()
        )
        counts_df = union_all(labeled_dfs).groupBy("table_name", report_by).agg(*counts)
        remaining_dfs = {
            name: get_remaining_rows(df) for name, df in delete_plan.items()
        }
        staged, report_df = run_concurrently(
            store.spark,
            [lambda: store.stage_all(remaining_dfs), lambda: materialize(counts_df)],
        )
    store.publish_all(staged)
    return report_df
