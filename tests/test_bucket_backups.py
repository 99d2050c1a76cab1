"""Test backing up a bucket and restoring it to exactly match the backup."""

from __future__ import annotations

import json

import pytest

from tests.support import time_at, bucket, collect_sorted_rows
from tidemill.errors import InvalidManifest, SourceUnavailable
from tidemill.jobs.bucket_backups import back_up_bucket, restore_bucket
from tidemill.sources.object_tables import ObjectTable


def test_restore_matches_backup_is_idempotent_and_rejects_corrupt_backup(spark, store):
    source_bucket = ObjectTable(store.table("files"))
    backup_bucket = ObjectTable(store.table("backups"))
    empty_backup_id = back_up_bucket(source_bucket, backup_bucket, "qa", now=time_at())
    original_objects = {"_a": "1,2", ".b/c": "", "lost": "é", "same": "x"}
    source_bucket.write(bucket(spark, original_objects))
    back_up_bucket(source_bucket, backup_bucket, "qa", "incremental", now=time_at(1))
    source_bucket.write(bucket(spark, {"_a": "1;2", "lost": None, "new": "y"}))

    actions = dict(
        collect_sorted_rows(restore_bucket(source_bucket, backup_bucket, "qa"))
    )
    assert actions == {
        "_a": "replaced",
        ".b/c": "unchanged",
        "lost": "restored",
        "new": "deleted",
        "same": "unchanged",
    }
    restored_rows = collect_sorted_rows(
        source_bucket.read().selectExpr("object_name", "string(content)", "generation")
    )
    assert restored_rows == sorted(
        (name, text, 1 if actions[name] == "unchanged" else 3)
        for name, text in original_objects.items()
    )
    version_count = source_bucket.table.count()
    assert set(
        collect_sorted_rows(
            restore_bucket(source_bucket, backup_bucket, "qa"), "action"
        )
    ) == {("unchanged",)}

    manifest_page = "qa/incremental/20240301_000001_manifest_0.json"
    backup_objects = dict(
        collect_sorted_rows(backup_bucket.read(), "object_name", "content")
    )
    assert {
        entry["name"]: backup_objects[entry["path"]].decode()
        for entry in json.loads(backup_objects[manifest_page])["files"]
    } == original_objects
    # Simulate corruption: first a missing backup object, then a truncated manifest.
    for corruption in (
        {"qa/incremental/20240301_000001/same": None},
        {manifest_page: backup_objects[manifest_page].decode()[:-9]},
    ):
        backup_bucket.write(bucket(spark, corruption))
        with pytest.raises(InvalidManifest):
            restore_bucket(source_bucket, backup_bucket, "qa")
    with pytest.raises(SourceUnavailable):
        restore_bucket(source_bucket, backup_bucket, "prod")
    assert source_bucket.table.count() == version_count

    restore_bucket(source_bucket, backup_bucket, "qa", backup_id=empty_backup_id)
    assert source_bucket.listing().isEmpty()
