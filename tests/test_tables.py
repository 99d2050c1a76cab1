"""Tests for catalog tables, database tables and the jobs that modify them."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import time_at, collect_sorted_rows
from tidemill.errors import SourceUnavailable, StatementFailed
from tidemill.jobs import loading
from tidemill.jobs.scripts import Statement, run_query, run_script
from tidemill.operators import changes, profiles
from tidemill.operators.frames import create_summary_df
from tidemill.operators.readiness import (
    FirstValueCheck,
    RowCountCheck,
    check_days,
    check_rows,
)
from tidemill.sources.tables import Namespace

DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


@pytest.fixture(params=["catalog", "database"])
def target(request, store, database):
    return (
        store.table("target")
        if request.param == "catalog"
        else database.table(f"{store.name}.target")
    )


def with_injected_failure(df):
    return df.withColumn(
        "id",
        F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error("made to fail")),
    )


def test_replace_merge_and_truncate_preserve_partitioning(spark, store):
    table = store.table("dated")
    schema = "id int, day date"
    table.replace_days(
        create_summary_df(spark, [(1, DAYS[0])], schema), "day", DAYS[:1]
    )
    table.replace(create_summary_df(spark, [(2, DAYS[1]), (3, None)], schema))
    changes_df = create_summary_df(
        spark, [(1, "update", 2, DAYS[2])], f"change_seq long, op string, {schema}"
    )
    assert collect_sorted_rows(
        loading.merge_changes(table, changes_df, ["id"], store.table("invalid"))
    ) == [(2, DAYS[2]), (3, None)]
    assert table.partition_columns() == ["day"]
    table.truncate()
    assert (table.partition_columns(), table.count()) == (["day"], 0)


def test_table_can_be_replaced_from_itself_with_new_schema(spark):
    table = Namespace(spark, "in_the_warehouse").table("numbers")
    original_df = table.replace(spark.range(2))
    table.replace(table.read().withColumn("odd name", F.col("id") * 2))
    assert collect_sorted_rows(spark.table("in_the_warehouse.numbers")) == [
        (0, 0),
        (1, 2),
    ]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]
    assert [entry.name for entry in spark.catalog.listTables("in_the_warehouse")] == [
        "numbers"
    ]
    assert all(
        "/the%20warehouse/in_the_warehouse.db/" in path
        for path in table.read().inputFiles()
    )


def test_copy_table_matches_columns_by_position(spark, store):
    source = store.table("source")
    destination = store.table("copy")
    with pytest.raises(SourceUnavailable):
        loading.copy_table(source, destination, create=True)
    source.replace(
        create_summary_df(
            spark, [(1, 10, "a"), (2, 20, "b")], "id int, n int, note string"
        )
    )
    with pytest.raises(SourceUnavailable):
        loading.copy_table(source, destination)
    assert loading.copy_table(source, destination, create=True) == 2
    assert loading.copy_table(source, destination, where="id = 2", truncate=True) == 1
    assert loading.copy_table(source, destination, ["n", "id"], where="id = 1") == 2
    assert collect_sorted_rows(destination.read()) == [(2, 20, "b"), (10, 1, None)]


def test_merge_changes_is_atomic_and_idempotent(spark, store):
    table = store.table("rows")
    rejected = store.table("rejected")
    table.replace(
        create_summary_df(spark, [(1, "a"), (2, "b"), (3, "c")], "id int, note string")
    )
    change_log = [
        (9, "update", 1, None),
        (1, "delete", 1, None),
        (2, "delete", 2, None),
        (3, "update", 4, "d"),
    ]
    change_log += [
        (3, "update", 4, "d"),
        (4, "DELETE", 3, None),
        (5, "insert", None, "e"),
        (6, "delete", 5, None),
    ]
    changes_df = create_summary_df(
        spark, change_log, "change_seq long, op string, id int, note string"
    )
    with pytest.raises(Exception, match="made to fail"):
        loading.merge_changes(
            table, with_injected_failure(changes_df), ["id"], rejected
        )
    assert table.count() == 3
    for _ in range(2):
        assert collect_sorted_rows(
            loading.merge_changes(table, changes_df, ["id"], rejected)
        ) == [(1, None), (3, "c"), (4, "d")]
        assert collect_sorted_rows(rejected.read(), "change_seq") == [(4,), (5,)]


def test_diff_applies_tolerance_to_numeric_columns_only(spark):
    nan = float("nan")
    inf = float("inf")
    schema = "id int, n double, note string"
    old_df = create_summary_df(
        spark,
        [(1, 1.0, "a"), (2, nan, None), (3, inf, ""), (4, 1.0, "a"), (5, None, None)],
        schema,
    )
    new_df = create_summary_df(
        spark,
        [
            (1, 1.0004, "a"),
            (2, None, None),
            (3, inf, None),
            (4, nan, "A"),
            (6, None, None),
        ],
        schema,
    )
    assert collect_sorted_rows(changes.diff(old_df, new_df, ["id"])) == [
        (1, "same", None),
        (2, "same", None),
        (3, "changed", "note"),
        (4, "changed", "n,note"),
        (5, "removed", None),
        (6, "added", None),
    ]


def test_query_parameters_are_bound_not_interpolated(spark):
    notes_df = create_summary_df(
        spark, [("x' OR 'a' = 'a",), ("other",)], "note string"
    )
    result_df = run_query(
        spark,
        "SELECT * FROM IDENTIFIER(:t) WHERE note = :n",
        {"n": "x' OR 'a' = 'a"},
        {"t": notes_df},
    )
    assert result_df.count() == 1


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT id / (id - 1) AS id FROM IDENTIFIER(:kept)",
        "SELEC 1",
        "DROP TABLE {target}",
    ],
)
def test_failed_statement_is_reported_and_nothing_is_published(spark, store, wrong):
    table = store.table("result")
    tables = {"numbers": spark.range(5)}
    filter_sql = "SELECT * FROM IDENTIFIER(:numbers) WHERE id < :below; "
    run_script([Statement("kept", filter_sql, {"below": 1})], tables, table)
    script = [
        Statement("kept", filter_sql, {"below": 4}),
        Statement("wrong", wrong.format(target=table.name)),
        Statement("last", "SELECT * FROM IDENTIFIER(:kept)"),
    ]
    with pytest.raises(StatementFailed) as exc_info:
        run_script(script, tables, table)
    assert (exc_info.value.position, exc_info.value.name, table.count()) == (
        2,
        "wrong",
        1,
    )


def test_profiling_handles_declared_lengths_defaults_and_empty_tables(spark, store):
    store.ensure()
    spark.sql(
        f"CREATE TABLE {store.name}.t (name VARCHAR(9), slots INT DEFAULT 1) USING parquet"
    )
    empty_df = store.table("t").read()
    assert collect_sorted_rows(profiles.profile_columns(empty_df)) == [
        ("name", 1, "varchar(9)", True, None, 0, 0, None),
        ("slots", 2, "int", True, "1", 0, 0, None),
    ]
    assert collect_sorted_rows(
        profiles.count_values(empty_df), "row_count", "distinct_count"
    ) == [(0, 0), (0, 0)]
    numbers_df = create_summary_df(
        spark, [(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,)], "n double"
    )
    assert collect_sorted_rows(
        profiles.count_values(numbers_df), "row_count", "null_count", "distinct_count"
    ) == [(5, 1, 2)]


@pytest.mark.parametrize("where", ["no_such_column > 0", "1 / (id - 1) > 0"])
def test_check_that_raises_is_marked_failed(spark, where):
    df = create_summary_df(
        spark, [(DAYS[0], 2, "b"), (DAYS[0], 1, None)], "day date, id int, note string"
    )
    checks = [
        RowCountCheck("any"),
        RowCountCheck("broken", where=where),
        FirstValueCheck("unset", "note", "id", None),
    ]
    assert collect_sorted_rows(check_days(df, "day", DAYS[0], DAYS[1], checks)) == [
        (DAYS[0], "any", "2", True),
        (DAYS[0], "broken", None, False),
        (DAYS[0], "unset", None, True),
        (DAYS[1], "any", "0", False),
        (DAYS[1], "broken", None, False),
        (DAYS[1], "unset", None, False),
    ]
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN|DIVIDE_BY_ZERO"):
        check_days(df, "day", DAYS[0], DAYS[1], checks, fail_on_error=True)


def test_check_rows_evaluates_entire_dataframe(spark):
    df = create_summary_df(
        spark,
        [(1, "some text", True), (2, None, False)],
        "id int, note string, flag boolean",
    )
    checks = [
        RowCountCheck("any"),
        RowCountCheck("enough", min_rows=2, where="flag"),
        FirstValueCheck("flag", "flag", "id", True),
        FirstValueCheck("number", "id", "-id", 2),
        FirstValueCheck("part", "note", "id", "text", exact=False),
        FirstValueCheck("whole", "note", "id", "text"),
        FirstValueCheck("wrong", "no_such_column", "id", None),
    ]
    assert [passed for *_, passed in collect_sorted_rows(check_rows(df, checks))] == [
        True,
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert not any(
        passed
        for *_, passed in collect_sorted_rows(check_rows(df.limit(0), checks[:-1]))
    )
