"""Create, restore, validate and expire backups of the platform's tables."""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemill.errors import (
    ConstraintViolation,
    InvalidManifest,
    SourceUnavailable,
    TidemillError,
)
from tidemill.functions import documents
from tidemill.functions.clock import to_utc
from tidemill.functions.paths import folder_of
from tidemill.jobs.migrations import HISTORY_FOREIGN_KEYS
from tidemill.operators import backups
from tidemill.operators.constraints import ForeignKey, find_violations
from tidemill.scratch import (
    IntermediateResults,
    materialize,
    new_folder_path,
    store_in,
    unique_name,
)
from tidemill.session import run_concurrently
from tidemill.sources import storage
from tidemill.sources.tables import Namespace, Table

log = logging.getLogger(__name__)

# Both types include all rows. A full backup also includes the table schemas.
BACKUP_TYPES = ("full", "incremental")
# Tables that the platform requires in order to run.
CRITICAL_TABLES = ("dags", "dag_runs", "task_instances")

_MANIFEST_ENTRY_SCHEMA = "file_name string, file_size bigint, file_type string, tables string, row_count bigint"


def create_snapshot(
    tables: Mapping[str, DataFrame],
    location: str,
    environment: str,
    backup_type: str = "full",
    now: datetime | None = None,
    backup_id: str | None = None,
) -> str:
    """Export ``tables`` concurrently to ``location/<type>/<timestamp>/`` and return the backup ID.

    The manifest is written last, so an interrupted backup has no manifest, is never restored and can be retried.
    """
    if backup_type not in BACKUP_TYPES:
        raise ValueError(
            f"backup_type must be one of {BACKUP_TYPES}, not {backup_type!r}"
        )
    spark = next(iter(tables.values())).sparkSession
    now = to_utc(now)
    folder = f"{location}/{backup_type}/{now:%Y%m%d_%H%M%S}"
    backup_name = f"backup_{environment}_{backup_type}_{now:%Y%m%d_%H%M%S}"
    if storage.exists(spark, f"{folder}/*{backups.MANIFEST_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds a finished backup")

    def build_manifest_entry(
        path: str, file_type: str, table_scope: str, row_count: int | None
    ) -> dict:
        file_name = posixpath.basename(path)
        file_size = storage.get_size_bytes(spark, path)
        return dict(
            file_name=file_name,
            file_size=file_size,
            file_type=file_type,
            tables=table_scope,
            row_count=row_count,
        )

    def export_table(name: str) -> dict:
        path = new_folder_path(folder, name)
        return build_manifest_entry(
            path, backup_type, name, store_in(path, tables[name]).count()
        )

    def export_schemas() -> dict:
        path = f"{folder}/{unique_name('schemas')}.json"
        storage.write_text(
            spark,
            path,
            json.dumps({name: df.schema.jsonValue() for name, df in tables.items()}),
        )
        return build_manifest_entry(path, "schema", "all", None)

    tasks = [partial(export_table, name) for name in tables] + (
        [export_schemas] if backup_type == "full" else []
    )
    manifest = {
        "backup_id": backup_id or backup_name,
        "timestamp": f"{now:%Y-%m-%dT%H:%M:%S}",
        "backup_type": backup_type,
        "environment": environment,
        "files": run_concurrently(spark, tasks),
    }
    storage.write_text(
        spark,
        f"{folder}/{backup_name}{backups.MANIFEST_SUFFIX}",
        json.dumps(manifest, indent=2),
    )
    return manifest["backup_id"]


def list_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per manifest under ``location``.

    The columns are ``backup_id``, ``backup_time``, ``folder``, ``files`` and ``sound`` (whether the manifest is valid).
    """
    pattern = f"{location}/*/*/*{backups.MANIFEST_SUFFIX}"
    if not storage.exists(spark, pattern):
        raise SourceUnavailable(f"there is no backup under {location}")
    content = F.col("content").cast("string")
    manifests_df = (
        spark.read.format("binaryFile")
        .load(pattern)
        .select("path", documents.parse_json_object(content).alias("manifest"))
    )
    return manifests_df.select(
        documents.string_at(F.col("manifest"), "$.backup_id").alias("backup_id"),
        backups.parse_name_timestamp(F.col("path")).alias("backup_time"),
        folder_of(F.col("path")).alias("folder"),
        F.try_variant_get(
            "manifest", "$.files", f"array<struct<{_MANIFEST_ENTRY_SCHEMA}>>"
        ).alias("files"),
        backups.is_valid_manifest(F.col("manifest")).alias("sound"),
    )


def select_snapshot(
    spark: SparkSession,
    location: str,
    backup_id: str | None = None,
    near: date | None = None,
) -> Row:
    """Select a snapshot by ``backup_id`` if given, else by closest date to ``near``, defaulting to the latest."""
    snapshots_df = list_snapshots(spark, location)
    dated_df = snapshots_df.filter(F.col("backup_time").isNotNull())
    if backup_id is not None:
        candidates_df = snapshots_df.filter(F.col("backup_id") == backup_id).orderBy(
            F.desc("backup_time"), "folder"
        )
    elif near is not None:
        candidates_df = dated_df.orderBy(
            F.abs(F.datediff("backup_time", F.lit(near))), "backup_time", "folder"
        )
    else:
        candidates_df = dated_df.orderBy(F.desc("backup_time"), "folder")
    snapshot = candidates_df.first()
    if snapshot is None:
        raise SourceUnavailable(f"no backup under {location} fits the request")
    if not snapshot.sound:
        raise InvalidManifest(
            f"the manifest in {snapshot.folder} needs {', '.join(backups.REQUIRED_MANIFEST_KEYS)} and files"
        )
    return snapshot


class RestoredTable(NamedTuple):
    """The result of restoring one table.

    ``status`` is "restored", "failed" or, in a dry run, "planned". ``target_rows`` is None if the table does not exist.
    """

    table_name: str
    status: str
    target_rows: int | None


@dataclass(frozen=True)
class RestoreReport:
    """The result of a restore. ``orphans`` counts orphaned rows per foreign key, or is None if not checked."""

    snapshot_id: str
    tables: Sequence[RestoredTable]
    critical_failure: bool
    orphans: Mapping[str, int] | None


def restore_snapshot(
    location: str,
    namespace: Namespace,
    backup_id: str | None = None,
    near: date | None = None,
    tables: Sequence[str] | None = None,
    dry_run: bool = False,
    critical_tables: Collection[str] = CRITICAL_TABLES,
    foreign_keys: Sequence[ForeignKey] = HISTORY_FOREIGN_KEYS,
) -> RestoreReport:
    """Restore ``tables`` (all by default) into ``namespace`` from the snapshot chosen by :func:`select_snapshot`.

    A table fails if its backup is unreadable or its row count does not match the manifest. A failed table is left
    unchanged and does not block the others. Foreign keys are checked afterwards, unless a critical table failed.
    """
    spark = namespace.spark
    snapshot = select_snapshot(spark, location, backup_id, near)
    entries = {
        entry.tables: entry
        for entry in snapshot.files
        if entry and entry.file_type != "schema"
    }

    def restore_table(name: str) -> RestoredTable:
        target = namespace.table(name)
        try:
            if name not in entries or not storage.exists(
                spark, snapshot.folder + entries[name].file_name
            ):
                raise SourceUnavailable(f"{snapshot.backup_id} has no data for {name}")
            backup_df = spark.read.parquet(snapshot.folder + entries[name].file_name)
            if entries[name].row_count not in (None, backup_df.count()):
                raise ConstraintViolation(
                    f"{snapshot.backup_id} no longer has all rows of {name}"
                )
            if not dry_run:
                target.replace(backup_df)
            status = "planned" if dry_run else "restored"
        except (TidemillError, PySparkException, Py4JJavaError) as error:
            log.warning("%s was not restored: %s", name, error)
            status = "failed"
        return RestoredTable(name, status, target.count() if target.exists() else None)

    results = run_concurrently(
        spark,
        [
            partial(restore_table, name)
            for name in (entries if tables is None else tables)
        ],
    )
    critical_failure = any(
        result.status == "failed" and result.table_name in critical_tables
        for result in results
    )
    orphan_counts = (
        None
        if dry_run or critical_failure
        else _count_orphans(namespace, foreign_keys, [r.table_name for r in results])
    )
    return RestoreReport(snapshot.backup_id, results, critical_failure, orphan_counts)


def _count_orphans(
    namespace: Namespace,
    foreign_keys: Sequence[ForeignKey],
    changed_tables: Collection[str],
) -> dict[str, int]:
    table_names = {name for fk in foreign_keys for name in (fk.table, fk.parent)}
    existing_tables = {
        name: namespace.table(name).read()
        for name in table_names
        if namespace.table(name).exists()
    }
    affected_fks = [
        fk
        for fk in foreign_keys
        if fk.table in changed_tables or fk.parent in changed_tables
    ]
    checkable_fks = [
        fk
        for fk in affected_fks
        if fk.table in existing_tables and fk.parent in existing_tables
    ]
    if not checkable_fks:
        return {}
    counts_df = (
        find_violations(existing_tables, checkable_fks)
        .groupBy("constraint_name")
        .agg(F.sum("row_count"))
    )
    return {fk.name: 0 for fk in checkable_fks} | dict(counts_df.collect())


def validate_backups(objects_df: DataFrame, missing_files_table: Table) -> DataFrame:
    """Validate every backup in a bucket listing and record any missing files in ``missing_files_table``."""
    manifest_files_df = materialize(backups.match_manifest_files(objects_df))
    missing_files_table.replace(
        manifest_files_df.filter(F.col("size_bytes").isNull()).select(
            "object_name", "file"
        )
    )
    return backups.assess_backups(objects_df, manifest_files_df)


def apply_retention(
    objects_df: DataFrame,
    namespace: Namespace,
    policy: backups.RetentionPolicy | None = None,
    now: datetime | None = None,
) -> tuple[int, DataFrame]:
    """Split the listed backups into the ``kept_objects`` and ``expired_objects`` tables. No objects are deleted.

    Returns the number of expired backups and a DataFrame of all objects with their retention action.
    """
    with IntermediateResults(namespace.spark) as intermediates:
        expired_df = intermediates.store(
            backups.find_expired_manifests(
                objects_df, to_utc(now), policy or backups.RetentionPolicy()
            )
        )
        expired_count = expired_df.count()
        actions_df = materialize(
            backups.assign_retention_actions(objects_df, expired_df, intermediates)
        )
    is_retained = F.col("action") == "keep"
    namespace.replace_all(
        {
            "kept_objects": actions_df.filter(is_retained),
            "expired_objects": actions_df.filter(~is_retained),
        }
    )
    log.info("%d backups expired", expired_count)
    return expired_count, actions_df
