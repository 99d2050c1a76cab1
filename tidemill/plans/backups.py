"""Plans that back up the platform's tables and manage the backups stored in the bucket."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.jobs import snapshots
from tidemill.operators import backups
from tidemill.scratch import new_scratch_path
from tidemill.sources.datasets import load, load_tables
from tidemill.sources.tables import Namespace

BACKUP_TABLES = (
    "dags",
    "dag_runs",
    "task_instances",
    "task_events",
    "variable_defs",
    "connection_defs",
)


def metadata_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a full backup and an incremental one (no schemas) a day later, then list both manifests' entries."""
    tables = load_tables(spark, data_dir, *BACKUP_TABLES)
    backup_path = new_scratch_path(spark, "backups")
    snapshots.create_snapshot(
        tables, backup_path, "prod", "full", now=datetime(2024, 4, 1)
    )
    snapshots.create_snapshot(
        tables, backup_path, "prod", "incremental", now=datetime(2024, 4, 2)
    )
    entries_df = snapshots.list_snapshots(spark, backup_path).select(
        "backup_id", F.inline("files")
    )
    return entries_df.select(
        "backup_id",
        F.col("tables").alias("table_name"),
        "file_type",
        "row_count",
        "file_size",
    )


def backup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention action (expire or keep) for each backup object as of 2024-04-01."""
    objects_df = load(spark, data_dir, "bucket_objects")
    namespace = Namespace.scratch(spark, "retention")
    _, actions_df = snapshots.apply_retention(
        objects_df, namespace, now=datetime(2024, 4, 1)
    )
    return actions_df


def backup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each backup has a valid manifest and that every file it lists exists."""
    missing_files_table = Namespace.scratch(spark, "backup_checks").table(
        "missing_files"
    )
    return snapshots.validate_backups(
        load(spark, data_dir, "bucket_objects"), missing_files_table
    )


def nearest_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each deployment's nearest backup for every restore date in February and March 2024."""
    backups_df = backups.parse_backup_names(load(spark, data_dir, "bucket_objects"))
    return backups.find_nearest_backups(backups_df, date(2024, 2, 1), date(2024, 3, 31))


def latest_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest backup for each deployment."""
    return backups.get_latest_backups(
        backups.parse_backup_names(load(spark, data_dir, "bucket_objects"))
    )
