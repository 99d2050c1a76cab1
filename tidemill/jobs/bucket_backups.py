"""Back up all files in a bucket, and restore the bucket to an exact mirror of a backup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.errors import InvalidManifest, SourceUnavailable
from tidemill.functions.clock import to_utc
from tidemill.jobs.snapshots import BACKUP_TYPES
from tidemill.operators.frames import create_summary_df
from tidemill.scratch import IntermediateResults, materialize
from tidemill.sources.object_tables import ObjectTable

# Manifests are split into JSON pages of about this many files, so that no task holds a whole manifest in memory.
FILES_PER_PAGE = 10_000

_FILES_SCHEMA = (
    "array<struct<name: string, path: string, size: bigint, sha256: string>>"
)
_MANIFEST_PAGE_SCHEMA = f"backup_id string, timestamp string, backup_type string, environment string, file_count bigint, files {_FILES_SCHEMA}"
_MANIFEST_PAGE_REGEX = r"\A([^/]+/[^/]+/(\d{8}_\d{6}))_manifest_\d+\.json\z"


def back_up_bucket(
    bucket: ObjectTable,
    backup_store: ObjectTable,
    environment: str,
    backup_type: str = "full",
    now: datetime | None = None,
) -> str:
    """Copy every file to ``<environment>/<type>/<timestamp>/<name>`` in ``backup_store``, and return the backup ID.

    Both backup types copy all files. The manifest, ``<timestamp>_manifest_<page>.json`` next to that folder, is written
    last. An interrupted backup therefore has no manifest, is never restored, and can be rerun.
    """
    if backup_type not in BACKUP_TYPES or "/" in environment:
        raise ValueError(
            f"backup_type must be one of {BACKUP_TYPES}, and the environment a plain name"
        )
    now, spark = to_utc(now), bucket.table.spark
    folder = f"{environment}/{backup_type}/{now:%Y%m%d_%H%M%S}"
    if (
        not _list_manifest_pages(backup_store)
        .filter(F.col("folder") == folder)
        .isEmpty()
    ):
        raise FileExistsError(f"{folder} already holds a finished backup")
    backup_path = F.concat(F.lit(f"{folder}/"), "object_name")
    with IntermediateResults(spark) as intermediates:
        listing_df = intermediates.store(bucket.listing())
        backup_store.write(
            bucket.read(listing_df).select(backup_path.alias("object_name"), "content")
        )
        file_count = listing_df.count()
        manifest_entry = F.struct("object_name", backup_path, "size_bytes", "sha256")
        grouped_by_page = listing_df.groupBy(
            F.pmod(
                F.xxhash64("object_name"), F.lit(file_count // FILES_PER_PAGE + 1)
            ).alias("page")
        )
        pages_df = grouped_by_page.agg(
            F.sort_array(F.collect_list(manifest_entry))
            .cast(_FILES_SCHEMA)
            .alias("files")
        )
        header_values = (
            _make_backup_id(folder),
            f"{now:%Y-%m-%dT%H:%M:%S}",
            backup_type,
            environment,
            file_count,
        )
        backup_store.write(
            (
                pages_df
                if file_count
                else create_summary_df(
                    spark, [(0, [])], f"page bigint, files {_FILES_SCHEMA}"
                )
            ).select(
                F.concat(F.lit(f"{folder}_manifest_"), "page", F.lit(".json")).alias(
                    "object_name"
                ),
                F.to_json(
                    F.struct(*map(F.lit, header_values), "files").cast(
                        f"struct<{_MANIFEST_PAGE_SCHEMA}>"
                    )
                ).alias("content"),
            )
        )
    return _make_backup_id(folder)


def restore_bucket(
    bucket: ObjectTable,
    backup_store: ObjectTable,
    environment: str,
    backup_id: str | None = None,
) -> DataFrame:
    """Restore ``bucket`` to exactly the files of a backup, by default the environment's latest, in one commit.

    Returns the ``action`` for each ``object_name``: restored, replaced, deleted or unchanged. Unchanged files are not
    rewritten. A backup whose manifest is unreadable or does not match its files is rejected before anything changes.
    """
    with IntermediateResults(bucket.table.spark) as intermediates:
        backup_files_df = _list_backup_files(
            backup_store,
            _resolve_backup_folder(backup_store, environment, backup_id),
            intermediates,
        )
        current_files_df = bucket.listing().select(
            F.col("object_name").alias("name"), F.col("sha256").alias("held")
        )
        action = (
            F.when(F.col("sha256").isNull(), "deleted")
            .when(F.col("held").isNull(), "restored")
            .when(F.col("held") != F.col("sha256"), "replaced")
            .otherwise("unchanged")
        )
        actions_df = materialize(
            backup_files_df.join(current_files_df, "name", "full").select(
                "name", action.alias("action")
            )
        )
        changes_df = actions_df.filter(F.col("action") != "unchanged")
        if not changes_df.isEmpty():
            upserts_df = backup_store.read(
                backup_files_df.join(changes_df, "name", "left_semi")
            ).select("name", "content")
            deletes_df = changes_df.filter(F.col("action") == "deleted").select(
                "name", F.lit(None)
            )
            bucket.write(
                upserts_df.union(deletes_df).withColumnRenamed("name", "object_name")
            )
    return actions_df.withColumnRenamed("name", "object_name")


def _make_backup_id(folder: str) -> str:
    return "backup_" + folder.replace("/", "_")


def _list_manifest_pages(backup_store: ObjectTable) -> DataFrame:
    """List all manifest pages, with the ``folder`` and timestamp (``stamp``) of their backups."""
    path_columns = {
        name: F.regexp_extract("object_name", _MANIFEST_PAGE_REGEX, group)
        for group, name in enumerate(["folder", "stamp"], 1)
    }
    return (
        backup_store.listing()
        .filter(F.col("object_name").rlike(_MANIFEST_PAGE_REGEX))
        .withColumns(path_columns)
    )


def _resolve_backup_folder(
    backup_store: ObjectTable, environment: str, backup_id: str | None
) -> str:
    pages_df = _list_manifest_pages(backup_store).filter(
        F.col("object_name").startswith(f"{environment}/")
    )
    if backup_id is not None:
        pages_df = pages_df.filter(
            F.concat(F.lit("backup_"), F.translate("folder", "/", "_")) == backup_id
        )
    folder = pages_df.agg(F.max_by("folder", F.struct("stamp", "folder"))).first()[0]
    if folder is None:
        raise SourceUnavailable(
            f"{environment} has no finished backup {backup_id or ''}".rstrip()
        )
    return folder


def _list_backup_files(
    backup_store: ObjectTable, folder: str, intermediates: IntermediateResults
) -> DataFrame:
    """List a backup's files with the original ``name`` of each, validated against the manifest."""
    raw_pages_df = backup_store.read(
        _list_manifest_pages(backup_store).filter(F.col("folder") == folder)
    )
    parsed_page = F.from_json(
        F.col("content").cast("string"), _MANIFEST_PAGE_SCHEMA
    ).alias("page")
    pages_df = intermediates.store(raw_pages_df.select(parsed_page).select("page.*"))
    is_valid_page = (
        F.col("backup_id").isNotNull()
        & F.col("file_count").isNotNull()
        & F.col("files").isNotNull()
    )
    all_pages_valid, expected_count = pages_df.agg(
        F.bool_and(is_valid_page), F.max("file_count")
    ).first()
    if not all_pages_valid:
        raise InvalidManifest(f"the manifest of {folder} is unreadable")
    entries_df = pages_df.select(F.inline("files")).select(
        "name", F.col("path").alias("object_name"), "sha256"
    )
    backup_files_df = intermediates.store(
        entries_df.join(backup_store.listing(), ["object_name", "sha256"])
    )
    if (actual_count := backup_files_df.count()) != expected_count:
        raise InvalidManifest(
            f"{folder} holds {actual_count} of the {expected_count} files that its manifest promises"
        )
    return backup_files_df
