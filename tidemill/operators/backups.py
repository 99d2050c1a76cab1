"""Queries over the backups in a bucket listing. Each backup is under ``backups/<deployment>/`` and has a manifest."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions import documents
from tidemill.functions.clock import SECONDS_PER_DAY, add_seconds, to_utc
from tidemill.functions.dates import parse_timestamp
from tidemill.functions.paths import folder_of
from tidemill.functions.values import evaluate_once
from tidemill.operators.constraints import flag_matches
from tidemill.operators.frames import all_of
from tidemill.operators.inventory import list_objects
from tidemill.scratch import IntermediateResults

BACKUP_ROOT = "backups/"
MANIFEST_SUFFIX = "_manifest.json"
MANIFEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Keys every manifest must contain, in addition to its file list.
REQUIRED_MANIFEST_KEYS = ("backup_id", "timestamp", "backup_type")


@dataclass(frozen=True)
class RetentionPolicy:
    """Backup retention period in days per environment. Zero or less means backups never expire."""

    days: Mapping[str, int] = field(default_factory=lambda: {"prod": 30, "qa": 14})
    default_days: int = 7


def parse_manifests(objects: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Return each manifest's ``object_name`` and parsed ``manifest`` variant (null if not a well-formed JSON object)."""
    manifests = list_objects(objects, root).filter(
        F.col("object_name").endswith(MANIFEST_SUFFIX)
    )
    return manifests.select(
        "object_name",
        evaluate_once(documents.parse_json_object(F.col("content"))).alias("manifest"),
    )


def is_valid_manifest(manifest: Column) -> Column:
    """Check that a parsed manifest has all required keys and a ``files`` array."""
    has_keys = all_of(
        documents.has_value(manifest, f"$.{key}") for key in REQUIRED_MANIFEST_KEYS
    )
    return has_keys & documents.get_variant_array(manifest, "$.files").isNotNull()


def parse_name_timestamp(name: Column) -> Column:
    """The time in a name that ends in ``_YYYYMMDD_HHMMSS_manifest.json``; null unless it is a real one."""
    timestamp_str = F.regexp_extract(
        name, rf"_([0-9]{{8}}_[0-9]{{6}}){re.escape(MANIFEST_SUFFIX)}\z", 1
    )
    return F.when(
        timestamp_str != "", parse_timestamp(timestamp_str, "yyyyMMdd_HHmmss")
    )


def explode_manifest_files(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest entry, with its ``file`` path resolved against the manifest's folder and ``file_size``."""
    entries = manifests.select(
        "object_name",
        F.explode(documents.get_variant_array(F.col("manifest"), "$.files")).alias(
            "entry"
        ),
    )
    file_path = F.concat(
        folder_of(F.col("object_name")),
        documents.string_at(F.col("entry"), "$.file_name"),
    )
    file_size = F.try_variant_get("entry", "$.file_size", "decimal(38, 9)")
    return entries.select(
        "object_name", file_path.alias("file"), file_size.alias("file_size")
    )


def match_manifest_files(objects: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Left join the files listed in valid manifests to the bucket listing. ``size_bytes`` is null for missing files."""
    stored_files = list_objects(objects, root).select(
        F.col("object_name").alias("file"), "size_bytes"
    )
    return explode_manifest_files(
        parse_manifests(objects, root).filter(is_valid_manifest(F.col("manifest")))
    ).join(stored_files, "file", "left")


def assess_backups(
    objects: DataFrame, manifest_files: DataFrame, root: str = BACKUP_ROOT
) -> DataFrame:
    """Compute each manifest's ``status`` (invalid, incomplete or ok) and file counts.

    ``manifest_files`` is the output of :func:`match_manifest_files`.
    """
    counts = manifest_files.groupBy("object_name").agg(
        F.count("*").alias("listed_files"),
        F.count_if(F.col("size_bytes").isNull()).alias("missing_files"),
        F.count_if(F.col("size_bytes") != F.col("file_size")).alias("wrong_size_files"),
    )
    validated = parse_manifests(objects, root).select(
        "object_name", is_valid_manifest(F.col("manifest")).alias("sound")
    )
    status = (
        F.when(~F.col("sound"), "invalid")
        .when(F.col("missing_files") > 0, "incomplete")
        .otherwise("ok")
    )
    return validated.join(counts, "object_name", "left").select(
        "object_name",
        status.alias("status"),
        *[
            F.when(F.col("sound"), F.coalesce(name, F.lit(0))).alias(name)
            for name in counts.columns[1:]
        ],
    )


def find_expired_manifests(
    objects: DataFrame,
    now: datetime,
    retention: RetentionPolicy,
    root: str = BACKUP_ROOT,
) -> DataFrame:
    """Return manifests whose ``timestamp`` is strictly older than their environment's retention period.

    Manifests that cannot be parsed never expire.
    """
    environment = documents.string_at(F.col("manifest"), "$.environment")
    retention_days = F.coalesce(
        *[F.when(environment == name, days) for name, days in retention.days.items()],
        F.lit(retention.default_days),
    ).cast("bigint")
    backup_time = parse_timestamp(
        documents.string_at(F.col("manifest"), "$.timestamp"), MANIFEST_TIME_FORMAT
    )
    return parse_manifests(objects, root).filter(
        (retention_days > 0)
        & (add_seconds(backup_time, retention_days * SECONDS_PER_DAY) < to_utc(now))
    )


def assign_retention_actions(
    objects: DataFrame,
    expired: DataFrame,
    intermediates: IntermediateResults,
    root: str = BACKUP_ROOT,
) -> DataFrame:
    """Assign each backup object an ``action``: "expire" for ``expired`` manifests and their files, otherwise "keep"."""
    expired_names = expired.select("object_name").union(
        explode_manifest_files(expired).select("file")
    )
    stored_objects = list_objects(objects, root).select("object_name", "size_bytes")
    flagged = flag_matches(
        stored_objects, expired_names, ["object_name"], "due", intermediates
    )
    return flagged.select(
        "object_name",
        "size_bytes",
        F.when(F.col("due"), "expire").otherwise("keep").alias("action"),
    )


def parse_backup_names(objects: DataFrame, root: str = BACKUP_ROOT) -> DataFrame:
    """Return each manifest's ``object_name`` with the ``deployment`` and ``backup_time`` parsed from that name."""
    deployment = F.regexp_extract(
        "object_name", rf"\A{re.escape(root)}([^/]+)/", 1
    ).alias("deployment")
    manifests = list_objects(objects, root).filter(
        F.col("object_name").endswith(MANIFEST_SUFFIX)
    )
    backups = manifests.select(
        deployment,
        "object_name",
        parse_name_timestamp(F.col("object_name")).alias("backup_time"),
    )
    return backups.filter(
        (F.col("deployment") != "") & F.col("backup_time").isNotNull()
    )


def get_latest_backups(backups: DataFrame) -> DataFrame:
    """Return the latest backup and the backup count per deployment, breaking ties by lowest object name."""
    latest_name = F.min_by(
        "object_name", F.struct(-F.unix_seconds("backup_time"), "object_name")
    )
    return backups.groupBy("deployment").agg(
        latest_name.alias("object_name"),
        F.max("backup_time").alias("backup_time"),
        F.count("*").alias("backups"),
    )


def find_nearest_backups(
    backups: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find the nearest backup in whole days for each deployment and ``target_date`` in an inclusive date range.

    Ties go to the earliest backup. Each day's first backup covers all dates up to the midpoints with the adjacent
    backup days, so no join is needed.
    """
    daily = backups.groupBy("deployment", F.to_date("backup_time").alias("day")).agg(
        F.min(F.struct("backup_time", "object_name")).alias("backup")
    )
    by_day = Window.partitionBy("deployment").orderBy("day")

    def midpoint(earlier: Column, later: Column) -> Column:
        return F.date_add(earlier, F.shiftright(F.datediff(later, earlier), 1))

    date_ranges = daily.withColumns(
        {
            "serves_from": F.greatest(
                F.date_add(midpoint(F.lag("day").over(by_day), F.col("day")), 1),
                F.lit(start_date),
            ),
            "serves_to": F.least(
                midpoint(F.col("day"), F.lead("day").over(by_day)), F.lit(end_date)
            ),
        }
    ).filter(F.col("serves_from") <= F.col("serves_to"))
    return date_ranges.withColumn(
        "target_date", F.explode(F.sequence("serves_from", "serves_to"))
    ).select(
        "deployment",
        "target_date",
        "backup.object_name",
        "backup.backup_time",
        F.datediff("day", "target_date").alias("days_off"),
    )
