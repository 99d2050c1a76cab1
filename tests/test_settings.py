"""Tests for importing and migrating variables and connections. All hosts and passwords are fake."""

from __future__ import annotations

import json

import pytest

from tests.support import collect_sorted_rows, table
from tidemill.jobs import settings
from tidemill.jobs.settings import ImportOptions


def make_variables_df(spark, *entries):
    rows = [
        dict(entry_id=n, section=section, var_key=key, val=val)
        for n, (section, key, val) in enumerate(entries)
    ]
    return table(spark, "variable_defs", rows)


def make_connections_df(spark, *entries):
    return table(
        spark,
        "connection_defs",
        [entry | dict(entry_id=n) for n, entry in enumerate(entries)],
    )


def get_report_counts(report) -> tuple[int, int, int]:
    return report.success, report.skipped, report.failed


def test_import_variables_resolves_section_precedence_and_placeholders(spark, store):
    entries = make_variables_df(
        spark,
        (None, "top", "${ENV}-${env}"),
        ("qa_only", "top", "section"),
        ("qa_only", "own", "first"),
        ("qa_only", "own", None),
        ("common", "own", "common"),
        ("prod_only", "foreign", "x"),
        (None, "environment", "wrong"),
        ("common", None, "x"),
        ("common", "k" * 251, "x"),
    )
    assert get_report_counts(
        settings.import_variables(entries, store.table("v"), ImportOptions("qa"))
    ) == (3, 0, 2)
    assert collect_sorted_rows(store.table("v").read()) == [
        ("environment", "qa"),
        ("own", "None"),
        ("top", "qa-${env}"),
    ]


@pytest.mark.parametrize(
    ("options", "expected_counts", "stored"),
    [
        ({}, (1, 2, 0), {"a": "old", "b": "new"}),
        ({"force": True}, (3, 0, 0), {"a": "new", "b": "new"}),
        ({"force": True, "skip_existing": True}, (1, 2, 0), {"a": "old", "b": "new"}),
        ({"force": True, "dry_run": True}, (3, 0, 0), {"a": "old"}),
    ],
)
def test_import_options(spark, store, options, expected_counts, stored):
    target = store.table("v")
    release_df = make_variables_df(spark, (None, "a", "new"), (None, "b", "new"))
    settings.import_variables(
        make_variables_df(spark, (None, "a", "old")), target, ImportOptions("dev")
    )
    assert (
        get_report_counts(
            settings.import_variables(
                release_df, target, ImportOptions("dev", **options)
            )
        )
        == expected_counts
    )
    settings.import_variables(release_df, target, ImportOptions("dev", **options))
    assert dict(collect_sorted_rows(target.read())) == stored | {"environment": "dev"}


def test_unknown_environment_is_rejected():
    with pytest.raises(ValueError, match="environment"):
        ImportOptions("staging")


def test_connections_are_resolved_validated_and_upserted(spark, store):
    entries = make_connections_df(
        spark,
        dict(conn_id="web_{ENV}", conn_type="http", host="first.{ENV}.invalid"),
        dict(
            conn_id="web_prod",
            conn_type="http",
            prod_config=dict(host="last.invalid", port=8),
        ),
        dict(
            conn_id="blanked",
            conn_type="http",
            host="h.invalid",
            prod_config=dict(host=""),
            password="made-up",
        ),
        dict(conn_id="elsewhere", conn_type="ssh", environments=["qa", None]),
        dict(conn_id="shell", conn_type="ssh"),
    )
    tables = target, rejected = store.table("stored"), store.table("rejected")
    assert get_report_counts(
        settings.import_connections(
            entries, *tables, ImportOptions("prod", dry_run=True)
        )
    ) == (2, 1, 1)
    assert not target.exists() and not rejected.exists()
    settings.import_connections(
        entries, *tables, ImportOptions("prod"), only="web_prod"
    )
    assert collect_sorted_rows(target.read(), "conn_id", "host") == [
        ("web_prod", "first.prod.invalid")
    ]
    report = settings.import_connections(
        entries, *tables, ImportOptions("prod", force=True)
    )
    assert collect_sorted_rows(report.outcome, "conn_id", "port", "action") == [
        ("shell", None, "created"),
        ("web_prod", 8, "updated"),
    ]
    assert collect_sorted_rows(rejected.read(), "conn_id", "issues") == [
        ("blanked", "missing_host")
    ]
    assert "password" not in rejected.read().columns


def test_rejected_connections_list_all_validation_issues(spark, store):
    entries = make_connections_df(
        spark,
        dict(conn_id="a\n", conn_type="postgres", login=""),
        dict(conn_id="", conn_type=None),
        dict(conn_id="c", conn_type="google_cloud_platform"),
        dict(conn_id="d", conn_type="google_cloud_platform", extra=""),
    )
    settings.split_connections(entries, store.table("valid"), store.table("rejected"))
    assert collect_sorted_rows(store.table("valid").read(), "conn_id") == [("d",)]
    assert collect_sorted_rows(
        store.table("rejected").read(), "entry_id", "issues"
    ) == [
        (0, "bad_conn_id,missing_host,missing_schema_name,missing_login"),
        (1, "missing_conn_id,missing_conn_type"),
        (2, "missing_extra"),
    ]


def test_migration_backfills_project_id_idempotently(spark, tmp_path):
    extras = [
        '{"project": "p\\"", "n": [1]}',
        '{"project": null}',
        '{"project": "p", "project_id": null}',
        "[1]",
        "{",
        None,
    ]
    entries = make_connections_df(
        spark,
        *[dict(conn_type="old", extra=extra) for extra in extras],
        dict(extra=extras[0]),
    )
    legacy_types = {"old": settings.GCP_CONN_TYPE}
    output_dir = tmp_path / "out"
    settings.migrate_connections(entries, str(output_dir), legacy_types, dry_run=True)
    assert not output_dir.exists()
    report = settings.migrate_connections(entries, str(output_dir), legacy_types)
    assert (report.processed, report.successful) == (7, 5)
    actual = collect_sorted_rows(
        report.migrated, "entry_id", "extra_status", "project_id", "extra"
    )
    assert [row[1] for row in actual] == [
        *["backfilled"] * 2,
        "unchanged",
        *["unreadable"] * 2,
        "none",
        "unchanged",
    ]
    assert (actual[0][2], json.loads(actual[1][3])) == (
        'p"',
        {"project": None, "project_id": None},
    )
    assert [row[3] for row in actual[2:6]] == extras[2:]
    rerun_df = settings.convert_connections(report.migrated, legacy_types)
    assert collect_sorted_rows(rerun_df, "conn_type", "extra") == collect_sorted_rows(
        report.migrated, "conn_type", "extra"
    )


@pytest.mark.parametrize("dry_run", [True, False])
def test_import_leaves_no_passwords_in_checkpoint_dir(
    spark, store, left_behind, dry_run
):
    # These credentials are fake.
    entry = dict(
        entry_id=1,
        conn_id="api",
        conn_type="http",
        host="h",
        login="l",
        password="made-up",
    )
    options = settings.ImportOptions("qa", dry_run=dry_run)
    target = store.table("connections")
    report = settings.import_connections(
        table(spark, "connection_defs", [entry]), target, store.table("bad"), options
    )
    assert (report.success, target.exists(), left_behind()) == (1, not dry_run, [])
