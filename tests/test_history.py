"""Tests for run history schema versioning, migration, purging, backups and duration trends."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import time_at, bucket, collect_sorted_rows, table
from tidemill.errors import ConstraintViolation, InvalidManifest, SourceUnavailable
from tidemill.jobs import migrations, snapshots
from tidemill.operators import backups, run_history
from tidemill.operators.constraints import ForeignKey, find_violations
from tidemill.sources.tables import Namespace, Table


@pytest.fixture
def history(spark):
    def make_run(row_id, dag_id, run_id, run_type="manual"):
        return dict(
            id=row_id,
            dag_id=dag_id,
            run_id=run_id,
            run_type=run_type,
            execution_date=time_at(days=row_id),
        )

    def make_task_row(dag_id, run_id, **extra_fields):
        return dict(dag_id=dag_id, run_id=run_id, task_id="t", **extra_fields)

    runs = [
        make_run(1, "a", "r", None),
        make_run(2, "a", "r"),
        make_run(3, "a", "r"),
        make_run(4, "gone", None),
        make_run(5, "b", "r"),
    ]
    instances = [
        make_task_row("a", "r"),
        make_task_row("a", "r", end_date=time_at(1)),
        *[make_task_row("a", "r", end_date=time_at(2))] * 3,
    ]
    rows_by_table = {
        "dags": [
            dict(dag_id="a", tasks=[dict(task_id="t", upstream=[None])]),
            dict(dag_id="b", is_active=False),
        ],
        "dag_runs": runs,
        "task_instances": [
            *instances,
            make_task_row("b", "r"),
            make_task_row("a", "purged"),
            make_task_row("a", "purged"),
        ],
        "task_events": [
            make_task_row("b", "r", event_id=1),
            make_task_row("a", "r", event_id=2),
            make_task_row("b", None, event_id=3),
        ],
    }
    return {name: table(spark, name, rows_by_table[name]) for name in rows_by_table}


def read_table_rows(store, table_names) -> dict:
    return {name: collect_sorted_rows(store.table(name).read()) for name in table_names}


def test_upgrade_is_idempotent_and_reversible(store, history):
    store.replace_all(history)
    original_rows = read_table_rows(store, history)
    migrations.upgrade(store)
    upgraded_rows = read_table_rows(store, history)
    migrations.upgrade(store)
    assert (migrations.get_schema_version(store), read_table_rows(store, history)) == (
        2,
        upgraded_rows,
    )
    assert {row[-3:] for row in upgraded_rows["task_instances"]} == {(-1, None, 1)}
    migrations.downgrade(store)
    assert (migrations.get_schema_version(store), read_table_rows(store, history)) == (
        1,
        original_rows,
    )


def test_inserts_after_upgrade_use_column_defaults(spark, store, history):
    store.replace_all(history)
    migrations.upgrade(store)
    spark.sql(f"INSERT INTO {store.name}.task_instances (dag_id) VALUES ('new')")
    assert collect_sorted_rows(
        store.table("task_instances").read().filter("dag_id = 'new'"),
        "map_index",
        "pool_slots",
    ) == [(-1, 1)]


def test_failed_upgrade_leaves_tables_unchanged(spark, store, history):
    store.replace_all(
        history | {"dag_runs": table(spark, "dag_runs", [dict(id=1, dag_id="a")])}
    )
    original_rows = read_table_rows(store, history)
    with pytest.raises(ConstraintViolation):
        migrations.upgrade(store)
    assert (migrations.get_schema_version(store), read_table_rows(store, history)) == (
        1,
        original_rows,
    )


def test_partially_applied_migration_is_rolled_back(
    spark, history, monkeypatch, tmp_path
):
    store = Namespace(spark, "undone", str(tmp_path / "100% odd"))
    store.replace_all(history)
    original_publishing = Table.publishing
    for migrate in (migrations.upgrade, migrations.downgrade):
        original_state = migrations.get_schema_version(store), read_table_rows(
            store, history
        )
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                Table,
                "publishing",
                lambda self, replacement: (
                    original_publishing(self, replacement)
                    if self.short_name == "dag_runs"
                    else 1 / 0
                ),
            )
            migrate(store)
        assert (
            migrations.get_schema_version(store),
            read_table_rows(store, history),
        ) == original_state
        migrate(store)


def test_interrupted_upgrade_can_be_resumed(store, history):
    store.replace_all(history)
    migrations.upgrade(store)
    store.table("task_instances").replace(history["task_instances"])
    store.table(migrations.VERSION_TABLE).drop()
    migrations.upgrade(store)
    assert [
        len(store.table(name).read().columns) for name in ("dag_runs", "task_instances")
    ] == [12, 15]


def test_migration_reconciles_row_counts(store, history):
    for _ in range(2):
        reconciliation_df = migrations.migrate_history(history, store)
    assert collect_sorted_rows(reconciliation_df) == [
        ("dag_runs", 5, 2, 1, 1, 1, False),
        ("dags", 2, 2, 0, 0, 0, True),
        ("task_instances", 8, 2, 2, 0, 4, False),
    ]
    assert collect_sorted_rows(
        store.table("dag_runs_refused").read(), "id", "reason"
    ) == [
        (1, "invalid"),
        (3, "duplicate"),
        (4, "orphan"),
    ]
    assert collect_sorted_rows(
        store.table("task_instances").read(), "dag_id", "end_date"
    ) == [("a", time_at(2)), ("b", None)]
    migrated_tables = {
        name: store.table(name).read()
        for name in ("dags", "dag_runs", "task_instances")
    }
    assert find_violations(
        migrated_tables,
        [*migrations.HISTORY_UNIQUE_KEYS, *migrations.HISTORY_FOREIGN_KEYS[:3]],
    ).isEmpty()


def test_purge_creates_no_new_orphans(store, history):
    counts_df = migrations.purge(history, {"dags": ~F.col("is_active")}, store)
    assert collect_sorted_rows(counts_df.filter("dag_id = 'b'").drop("dag_id")) == [
        ("dag_runs", 0, 1, 0),
        ("dags", 0, 1, 0),
        ("task_events", 1, 0, 1),
        ("task_instances", 0, 1, 0),
    ]
    tables_after_purge = {name: store.table(name).read() for name in history}
    assert collect_sorted_rows(
        tables_after_purge["task_events"], "event_id", "dag_id", "task_id"
    ) == [
        (1, None, None),
        (2, "a", "t"),
        (3, "b", "t"),
    ]
    foreign_keys = migrations.HISTORY_FOREIGN_KEYS
    assert collect_sorted_rows(
        find_violations(tables_after_purge, foreign_keys)
    ) == collect_sorted_rows(find_violations(history, foreign_keys))


def test_snapshot_round_trip_and_dry_run(store, history, tmp_path):
    backup_id = snapshots.create_snapshot(history, str(tmp_path), "qa", now=time_at())
    assert backup_id == "backup_qa_full_20240301_000000"
    with pytest.raises(FileExistsError):
        snapshots.create_snapshot(history, str(tmp_path), "qa", now=time_at())
    dry_run_report = snapshots.restore_snapshot(str(tmp_path), store, dry_run=True)
    assert {result[1:] for result in dry_run_report.tables} == {("planned", None)}
    report = snapshots.restore_snapshot(str(tmp_path), store, backup_id)
    assert read_table_rows(store, history) == {
        name: collect_sorted_rows(df) for name, df in history.items()
    }
    assert report.orphans == {
        "run_to_dag": 1,
        "instance_to_dag": 0,
        "instance_to_run": 2,
        "event_to_instance": 0,
    }


def test_select_snapshot(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(SourceUnavailable):
        snapshots.select_snapshot(spark, location)
    for backup_id, day in (("early", 0), ("late", 4)):
        snapshots.create_snapshot(
            {"t": spark.range(1)},
            location,
            "qa",
            "incremental",
            time_at(days=day),
            backup_id,
        )
    with pytest.raises(Exception, match="stopped"):
        snapshots.create_snapshot(
            {"t": spark.range(1).filter(F.raise_error("stopped").isNull())},
            location,
            "qa",
            now=time_at(days=9),
        )
    assert snapshots.select_snapshot(spark, location).backup_id == "late"
    assert (
        snapshots.select_snapshot(spark, location, near=date(2024, 3, 3)).backup_id
        == "early"
    )
    assert (
        snapshots.select_snapshot(spark, location, near=date(2024, 3, 4)).backup_id
        == "late"
    )
    (tmp_path / "full/20240310_000000/x_20240310_000000_manifest.json").write_text(
        '{"backup_id": "x", "files": []}'
    )
    with pytest.raises(InvalidManifest):
        snapshots.select_snapshot(spark, location)


def test_row_count_mismatch_fails_restore_of_affected_table_only(
    spark, store, tmp_path
):
    snapshots.create_snapshot(
        {"dags": spark.range(4), "notes": spark.range(4)},
        str(tmp_path),
        "qa",
        now=time_at(),
    )
    (export_path,) = tmp_path.glob("full/20240301_000000/dags_*")
    spark.range(3).write.parquet(str(export_path), mode="overwrite")
    store.replace_all({"dags": spark.range(1), "notes": spark.range(1)})
    report = snapshots.restore_snapshot(
        str(tmp_path), store, tables=["dags", "notes", "other"]
    )
    assert report.tables == [
        ("dags", "failed", 1),
        ("notes", "restored", 4),
        ("other", "failed", None),
    ]
    assert report.critical_failure and report.orphans is None


def make_manifest_json(
    timestamp="2024-03-01T00:00:00", environment="prod", **file_sizes
) -> str:
    files = [dict(file_name=name, file_size=size) for name, size in file_sizes.items()]
    return json.dumps(
        dict(
            backup_id="b",
            timestamp=timestamp,
            backup_type="full",
            environment=environment,
            files=files,
        )
    )


def test_retention_expires_strictly_older_manifests_with_their_files(spark, store):
    # The truncated manifest is synthetic test data.
    objects = {
        "backups/d/1/a_manifest.json": make_manifest_json(
            "2024-02-29T23:59:59", dump=1, absent=1
        ),
        "backups/d/1/dump": "x",
        "backups/d/1/unlisted": "x",
        "backups/d/2/a_manifest.json": make_manifest_json(dump=1),
        "backups/d/2/dump": "x",
        "backups/d/3/a_manifest.json": make_manifest_json("2020-01-01T00:00:00")[:-1],
        "backups/d/4/a_manifest.json": make_manifest_json(environment=None),
    }
    removed_count, _ = snapshots.apply_retention(
        bucket(spark, objects), store, now=time_at(days=30)
    )
    expired_names = [
        name
        for (name,) in collect_sorted_rows(
            store.table("expired_objects").read(), "object_name"
        )
    ]
    assert expired_names == [
        "backups/d/1/a_manifest.json",
        "backups/d/1/dump",
        "backups/d/4/a_manifest.json",
    ]
    assert (removed_count, store.table("kept_objects").count()) == (2, 4)
    no_expiry_policy = backups.RetentionPolicy({"prod": 0}, default_days=-1)
    assert (
        snapshots.apply_retention(
            bucket(spark, objects), store, no_expiry_policy, time_at(days=999)
        )[0]
        == 0
    )


def test_validation_checks_every_listed_file(spark, store):
    objects = {
        "backups/d/a_manifest.json": make_manifest_json(dump=9, absent=1, other=None),
        "backups/d/b_manifest.json": make_manifest_json(),
        "backups/d/c_manifest.json": make_manifest_json(timestamp=None, absent=1),
        "backups/d/dump": "x",
        "backups/d/other": "x",
    }
    validation_df = snapshots.validate_backups(
        bucket(spark, objects), store.table("missing")
    )
    assert [row[1:] for row in collect_sorted_rows(validation_df)] == [
        ("incomplete", 3, 1, 1),
        ("ok", 0, 0, 0),
        ("invalid", None, None, None),
    ]
    assert collect_sorted_rows(store.table("missing").read()) == [
        ("backups/d/a_manifest.json", "backups/d/absent")
    ]


def test_duration_trend_is_fit_before_cutoff_and_evaluated_on_holdout(spark):
    rng = random.Random(1)

    def make_successful_instance(task_id: str, day: float, duration: float) -> dict:
        return dict(
            dag_id="w",
            run_id=str(day),
            task_id=task_id,
            state="success",
            start_date=time_at(days=day),
            duration=duration,
        )

    rows = [
        make_successful_instance("slowing", day, 100 + 2 * day + rng.uniform(-1, 1))
        for day in range(-30, 10)
    ]
    rows += [
        make_successful_instance("jumped", day, 50.0 if day < 0 else 80.0)
        for day in range(-5, 3)
    ] * 2
    rows += [
        make_successful_instance("new", -1 - hour / 24, 5.0) for hour in range(20)
    ] + [make_successful_instance("slowing", -3, float("nan"))]
    jumped_trend, slowing_trend = collect_sorted_rows(
        run_history.fit_duration_trends(table(spark, "task_instances", rows), time_at())
    )
    assert jumped_trend == ("w", "jumped", 5, 3, 0.0, 50.0, 30.0)
    assert (
        slowing_trend[2:6] == pytest.approx((30, 10, 2, 100), rel=0.02)
        and slowing_trend[6] < 1
    )


def test_purge_retains_no_copy_of_deleted_rows(spark, store, left_behind):
    tables = {"dags": table(spark, "dags", [dict(dag_id="a"), dict(dag_id="b")])}
    tables["dag_runs"] = table(
        spark, "dag_runs", [dict(id=1, dag_id="a"), dict(id=2, dag_id="b")]
    )
    foreign_key = ForeignKey("run_to_dag", "dag_runs", "dags", ["dag_id"])
    migrations.purge(tables, {"dags": F.col("dag_id") == "a"}, store, [foreign_key])
    assert collect_sorted_rows(store.table("dag_runs").read(), "id") == [(2,)]
    assert left_behind() == [
        ["table_name", "dag_id", "kept_rows", "deleted_rows", "cleared_rows"]
    ]
