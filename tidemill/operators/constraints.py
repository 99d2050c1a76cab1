"""Constraints that file-based tables do not enforce: violation checks, insert validation and cascading deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.values import is_true
from tidemill.operators.frames import all_of, any_of, null_safe_join, union_all
from tidemill.scratch import IntermediateResults
from tidemill.session import run_concurrently

Tables = Mapping[str, DataFrame]


def _count_non_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    key_not_null = all_of(F.col(name).isNotNull() for name in columns)
    return (
        df.filter(key_not_null).groupBy(*columns).agg(F.count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class Unique:
    """Requires ``columns`` to be unique across rows. Keys containing a null are exempt."""

    name: str
    table: str
    columns: Sequence[str]

    def violations(self, tables: Tables) -> DataFrame:
        return _count_non_null_keys(tables[self.table], self.columns).filter(
            F.col("row_count") > 1
        )


@dataclass(frozen=True)
class NotNull:
    """Requires ``column`` to be non-null. Violation counts are grouped by ``report_by``."""

    name: str
    table: str
    column: str
    report_by: Sequence[str] = ()

    def violations(self, tables: Tables) -> DataFrame:
        null_rows = tables[self.table].filter(F.col(self.column).isNull())
        return (
            null_rows.groupBy(*self.report_by)
            .agg(F.count("*").alias("row_count"))
            .filter(F.col("row_count") > 0)
        )


@dataclass(frozen=True)
class ForeignKey:
    """Requires each row of ``table`` to match a row of ``parent`` on ``columns``. Keys containing a null are exempt."""

    name: str
    table: str
    parent: str
    columns: Sequence[str]
    on_delete: Literal["cascade", "set null"] = "cascade"

    def __post_init__(self) -> None:
        if self.on_delete not in ("cascade", "set null"):
            raise ValueError(
                f"on_delete must be 'cascade' or 'set null', not {self.on_delete!r}"
            )

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent].select(*self.columns).distinct()
        return _count_non_null_keys(tables[self.table], self.columns).join(
            parent_keys, list(self.columns), "left_anti"
        )


def find_violations(
    tables: Tables, constraints: Sequence[Unique | NotNull | ForeignKey]
) -> DataFrame:
    """Return the ``row_count`` per constraint and violating key. Other constraints' key columns are null."""
    result = union_all(
        c.violations(tables).select(F.lit(c.name).alias("constraint_name"), "*")
        for c in constraints
    )
    return result.select(
        *[name for name in result.columns if name != "row_count"], "row_count"
    )


def flag_matches(
    df: DataFrame,
    other: DataFrame,
    columns: Sequence[str],
    output_col: str,
    scratch: IntermediateResults,
) -> DataFrame:
    """Add ``output_col``, which is true if the row matches a row of ``other`` on ``columns``. Nulls never match."""
    # Spark's skew join optimization applies only if neither side comes directly from an aggregation on the join keys.
    keys = scratch.store(other.select(*columns).distinct()).withColumn(
        output_col, F.lit(True)
    )
    return df.join(keys, list(columns), "left").select(
        *df.columns, is_true(F.col(output_col)).alias(output_col)
    )


def validate_inserts(
    df: DataFrame,
    parents: DataFrame,
    foreign_key: Sequence[str],
    required_columns: Sequence[str],
    key: Sequence[str],
    rank: Column,
    scratch: IntermediateResults,
) -> DataFrame:
    """Validate rows against a table's constraints, adding a rejection ``reason`` and a row count, ``copies``.

    The reason is "orphan" if the row has no parent, else "invalid" if any of ``required_columns`` is null, else
    "duplicate" for all but the row with the lowest ``rank`` per ``key``, whose reason is null. Duplicate keys are
    detected from the key columns alone, and only their rows are compared in full.
    """
    missing_required = any_of(F.col(name).isNull() for name in required_columns)
    reason = F.when(~F.col("has_parent"), "orphan").when(missing_required, "invalid")
    lookups = [
        lambda: flag_matches(df, parents, foreign_key, "has_parent", scratch).select(
            *df.columns, reason.alias("reason")
        ),
        lambda: scratch.store(
            df.groupBy(*key).count().filter("count > 1").select(*key)
        ),
    ]
    checked, duplicate_keys = run_concurrently(df.sparkSession, lookups)
    duplicates = (
        null_safe_join(checked, duplicate_keys, key, "left_semi")
        .groupBy(*checked.columns)
        .agg(F.count("*").alias("copies"))
    )
    duplicates = scratch.store(duplicates)
    is_valid = F.col("reason").isNull()
    sort_key = F.struct(rank.alias("_rank"), *df.columns)
    top_rows = scratch.store(
        duplicates.filter(is_valid).groupBy(*key).agg(F.min(sort_key).alias("winning"))
    )
    accepted_count = (is_valid & (sort_key == F.col("winning"))).cast("bigint")
    rejected_count = F.col("copies") - accepted_count
    outcomes = F.array(
        F.struct(
            F.lit(None).cast("string").alias("reason"), accepted_count.alias("copies")
        ),
        F.struct(
            F.coalesce("reason", F.lit("duplicate")).alias("reason"),
            rejected_count.alias("copies"),
        ),
    )
    resolved = (
        null_safe_join(duplicates, top_rows, key, "left")
        .select(*df.columns, F.inline(outcomes))
        .filter(F.col("copies") > 0)
    )
    return resolved.unionByName(
        null_safe_join(checked, duplicate_keys, key, "left_anti").withColumn(
            "copies", F.lit(1)
        )
    )


def plan_cascade_delete(
    tables: Tables,
    conditions: Mapping[str, Column],
    foreign_keys: Sequence[ForeignKey],
    scratch: IntermediateResults,
) -> dict[str, DataFrame]:
    """Plan a cascading delete through foreign keys, parent tables first. Only the deleted keys are materialized.

    Each table is returned with two extra columns: ``fate`` (kept, deleted or cleared) and ``cleared_columns``.
    """
    parents_by_table = {
        name: [fk.parent for fk in foreign_keys if fk.table == name] for name in tables
    }
    plans: dict[str, DataFrame] = {}
    for name in TopologicalSorter(parents_by_table).static_order():
        df = tables[name]
        is_deleted = is_true(conditions.get(name, F.lit(False)))
        cleared = F.array().cast("array<string>")
        for i, fk in enumerate(fk for fk in foreign_keys if fk.table == name):
            orphan_col = f"_lost_parent_{i}"
            df = flag_matches(
                df,
                plans[fk.parent].filter(F.col("fate") == "deleted"),
                fk.columns,
                orphan_col,
                scratch,
            )
            if fk.on_delete == "cascade":
                is_deleted = is_deleted | F.col(orphan_col)
            else:
                cleared = F.when(
                    F.col(orphan_col), F.concat(cleared, F.lit(list(fk.columns)))
                ).otherwise(cleared)
        action = (
            F.when(is_deleted, "deleted")
            .when(F.size(cleared) > 0, "cleared")
            .otherwise("kept")
        )
        plans[name] = df.select(
            *tables[name].columns,
            action.alias("fate"),
            cleared.alias("cleared_columns"),
        )
    return plans


def get_remaining_rows(plan: DataFrame) -> DataFrame:
    """Apply one table's plan from :func:`plan_cascade_delete`: drop deleted rows and set cleared columns to null."""
    names = plan.drop("fate", "cleared_columns").columns
    values = [
        F.when(~F.array_contains("cleared_columns", name), F.col(name)).alias(name)
        for name in names
    ]
    return plan.filter(F.col("fate") != "deleted").select(*values)
