"""Plans for deploying variables and connections across releases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.jobs import settings
from tidemill.jobs.settings import ImportOptions
from tidemill.operators.frames import union_all
from tidemill.scratch import new_scratch_path
from tidemill.session import run_concurrently
from tidemill.sources.datasets import load
from tidemill.sources.tables import Namespace


def _split_releases(definitions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return definitions_df.filter(F.col("revision") == 1), definitions_df.filter(
        F.col("revision") == 2
    )


def variable_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the previous and then the new release of variables into each environment, overwriting except in prod."""
    previous_df, new_df = _split_releases(load(spark, data_dir, "variable_defs"))

    def import_releases(environment: str) -> DataFrame:
        target_table = Namespace.scratch(spark, environment).table("variables")
        settings.import_variables(previous_df, target_table, ImportOptions(environment))
        report = settings.import_variables(
            new_df,
            target_table,
            ImportOptions(environment, force=environment != "prod"),
        )
        return report.outcome.select(F.lit(environment).alias("environment"), "*")

    return union_all(
        run_concurrently(
            spark,
            [
                partial(import_releases, environment)
                for environment in settings.ENVIRONMENTS
            ],
        )
    )


def environment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables in the new release that differ across dev, qa and prod."""
    _, new_df = _split_releases(load(spark, data_dir, "variable_defs"))
    return settings.detect_variable_drift(new_df)


def connection_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the previous release of connections into prod, then upsert the new one. The result omits passwords."""
    previous_df, new_df = _split_releases(load(spark, data_dir, "connection_defs"))
    prod = Namespace.scratch(spark, "prod")
    target_table = prod.table("connections")
    settings.import_connections(
        previous_df, target_table, prod.table("rejected_last"), ImportOptions("prod")
    )
    report = settings.import_connections(
        new_df,
        target_table,
        prod.table("rejected_new"),
        ImportOptions("prod", force=True),
    )
    return report.outcome.select(
        "conn_id",
        "entry_id",
        "conn_type",
        "host",
        "schema_name",
        "login",
        "port",
        "extra",
        "action",
    )


def connection_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy connection definitions and report what changed in each."""
    report = settings.migrate_connections(
        load(spark, data_dir, "connection_defs"), new_scratch_path(spark, "migrated")
    )
    return report.migrated.select(
        "entry_id",
        "conn_id",
        "conn_type",
        "recoded",
        "extra_status",
        "project_id",
        "extra",
    )


def connection_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw connection definitions and split them into valid and rejected tables."""
    definitions_df = load(spark, data_dir, "connection_defs")
    namespace = Namespace.scratch(spark, "connections")
    validated_df = settings.split_connections(
        definitions_df, namespace.table("valid"), namespace.table("rejected")
    )
    return validated_df.select("entry_id", "conn_id", "valid", "issues")
