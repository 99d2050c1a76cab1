"""Change data capture (CDC) by key: applying a change log, upserting, and diffing two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidemill.functions.values import is_true, nan_to_null
from tidemill.operators.frames import all_of, top_row_per_key

OPERATIONS = ("insert", "update", "delete")


def is_valid_change(keys: Sequence[str]) -> Column:
    """Return whether a change log row has a supported ``op`` and no null key columns."""
    return is_true(F.col("op").isin(*OPERATIONS)) & all_of(
        F.col(key).isNotNull() for key in keys
    )


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the valid change with the highest ``change_seq`` for each key."""
    return top_row_per_key(
        changes.filter(is_valid_change(keys)), keys, F.col("change_seq")
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change log to ``df``. The latest change for each key either deletes the row or upserts it in full."""
    changed_keys = changes.filter(is_valid_change(keys)).select(*keys).distinct()
    upserts = (
        get_latest_changes(changes, keys)
        .filter(F.col("op") != "delete")
        .select(*df.columns)
    )
    return (
        df.join(changed_keys, list(keys), "left_anti")
        .select(*df.columns)
        .unionByName(upserts)
    )


def _full_outer_join(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, nesting each side's non-key columns in the structs ``old`` and ``new``."""
    values = F.struct(*[name for name in old.columns if name not in keys])
    return old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], overwrite: bool
) -> DataFrame:
    """Upsert ``source`` into ``target`` and label each row with its ``action``: created, updated, skipped or kept.

    Both sides must have unique, non-null keys.
    """
    old, new = F.col("old"), F.col("new")
    conflict_action = "updated" if overwrite else "skipped"
    action = (
        F.when(old.isNull(), "created")
        .when(new.isNull(), "kept")
        .otherwise(conflict_action)
    )
    resolved = F.coalesce(new, old) if overwrite else F.coalesce(old, new)
    merged = _full_outer_join(target, source, keys).select(
        *keys, resolved.alias("winner"), action.alias("action")
    )
    return merged.select(*keys, "winner.*", "action").select(*target.columns, "action")


def diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Compare two versions of a table by unique key, setting ``outcome`` to added, removed, changed or same.

    Floating-point columns match within ``tolerance``, with NaN treated as null. All other columns use null-safe
    equality. ``changed_columns`` lists the columns that differ in a changed row.
    """

    def values_match(name: str) -> Column:
        before = F.col("old")[name]
        after = F.col("new")[name]
        if not isinstance(old.schema[name].dataType, (DoubleType, FloatType)):
            return before.eqNullSafe(after)
        return nan_to_null(before).eqNullSafe(nan_to_null(after)) | is_true(
            F.abs(before - after) <= tolerance
        )

    diff_columns = F.concat_ws(
        ",",
        *[
            F.when(~values_match(name), name)
            for name in old.columns
            if name not in keys
        ],
    )
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    compared = _full_outer_join(old, new, keys).withColumn(
        "differing", F.when(in_both, diff_columns)
    )
    changed = F.col("differing") != ""
    outcome = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(changed, "changed")
    )
    return compared.select(
        *keys,
        outcome.otherwise("same").alias("outcome"),
        F.when(changed, F.col("differing")).alias("changed_columns"),
    )
