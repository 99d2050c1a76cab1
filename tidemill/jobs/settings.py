"""Import an environment's variables and connections into its tables, and migrate legacy connections."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import documents
from tidemill.functions.values import is_null_or_empty, is_true
from tidemill.operators.changes import upsert
from tidemill.operators.frames import top_row_per_key, create_summary_df
from tidemill.session import run_concurrently
from tidemill.sources import exports
from tidemill.sources.tables import Table

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "qa", "prod")
MAX_KEY_LENGTH = 250

GCP_CONN_TYPE = "google_cloud_platform"
# Legacy connection types mapped to their replacements.
LEGACY_CONN_TYPES = {"google_cloud_storage": GCP_CONN_TYPE, "bigquery": GCP_CONN_TYPE}
# Required fields by connection type.
REQUIRED_FIELDS = {
    "postgres": ("host", "schema_name", "login"),
    "http": ("host",),
    "aws": ("login", "password"),
}

_TEXT_FIELDS = (
    "conn_id",
    "conn_type",
    "host",
    "schema_name",
    "login",
    "password",
    "extra",
)
_OVERRIDABLE_FIELDS = ("host", "login", "port")


@dataclass(frozen=True)
class ImportOptions:
    """Import options. Existing keys are overwritten only if ``force`` is set and ``skip_existing`` is not."""

    environment: str
    force: bool = False
    skip_existing: bool = False
    dry_run: bool = False

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {self.environment!r}"
            )

    @property
    def overwrite(self) -> bool:
        return self.force and not self.skip_existing


@dataclass(frozen=True)
class ImportReport:
    """Import counts and the resulting table contents (a preview in a dry run), with each key's ``action``."""

    success: int
    skipped: int
    failed: int
    outcome: DataFrame = field(repr=False)


def _upsert_entries(
    validated_df: DataFrame,
    updates_df: DataFrame,
    target: Table,
    key: str,
    options: ImportOptions,
) -> ImportReport:
    """Upsert ``updates_df``, the deduplicated ``valid`` rows of ``validated_df``, into ``target``.

    Values may be secrets, so they are only written to the target's next version. A dry run writes nothing.
    """
    merged_df = upsert(
        target.read_or_empty(updates_df), updates_df, [key], options.overwrite
    )
    counts_df = validated_df.agg(F.count_if("valid"), F.count_if(~F.col("valid")))

    def apply_upsert() -> tuple[DataFrame, int]:
        result_df = merged_df
        if not options.dry_run:
            staged = target.stage(merged_df)
            target.publish(replace(staged, rows=staged.rows.drop("action")))
            result_df = staged.rows
        return (
            result_df,
            result_df.filter(F.col("action").isin("created", "updated")).count(),
        )

    (result_df, success_count), (valid_count, failed_count) = run_concurrently(
        target.spark, [apply_upsert, counts_df.first]
    )
    report = ImportReport(
        success_count, valid_count - success_count, failed_count, result_df
    )
    log.info("%s into %s: %s", options, target.name, report)
    return report


def _section_precedence(environment: Column) -> Column:
    """Return the precedence of a variable's section in ``environment``, or null if the section does not apply."""
    section = F.col("section")
    env_section = F.concat(environment, F.lit("_only"))
    return (
        F.when(section == "common", 1)
        .when(section == env_section, 2)
        .when(section.isNull(), 3)
    )


def resolve_variables(entries_df: DataFrame, environment: str) -> DataFrame:
    """Resolve one ``val`` per ``var_key`` by precedence: top level, then environment section, then common section.

    Within a section, the last entry wins. The "environment" key is always set to the environment name.
    """
    precedence = _section_precedence(F.lit(environment)).alias("layer")
    applicable_df = entries_df.select("var_key", "val", precedence, "entry_id").filter(
        F.col("layer").isNotNull()
    )
    env_name_df = create_summary_df(
        entries_df.sparkSession,
        [("environment", environment, 4, 0)],
        applicable_df.schema.toDDL(),
    )
    resolved_df = top_row_per_key(
        applicable_df.union(env_name_df), ["var_key"], F.struct("layer", "entry_id")
    )
    value = F.coalesce(
        F.replace("val", F.lit("${ENV}"), F.lit(environment)), F.lit("None")
    )
    return resolved_df.select("var_key", value.alias("val"))


def import_variables(
    entries_df: DataFrame, target: Table, options: ImportOptions
) -> ImportReport:
    """Upsert an environment's variables into ``target``. Null and overlong keys count as failed and are not stored."""
    is_valid_key = is_true(F.length("var_key") <= MAX_KEY_LENGTH)
    validated_df = resolve_variables(entries_df, options.environment).withColumn(
        "valid", is_valid_key
    )
    return _upsert_entries(
        validated_df,
        validated_df.filter("valid").drop("valid"),
        target,
        "var_key",
        options,
    )


def detect_variable_drift(entries_df: DataFrame) -> DataFrame:
    """Return the variables that are "missing" or "different" across environments, with each environment's value.

    Placeholders are not substituted, so a value that differs only by the environment name does not count as drift.
    """
    keyed_df = entries_df.filter(F.col("var_key").isNotNull())
    agg_exprs = []
    for environment in ENVIRONMENTS:
        precedence = _section_precedence(F.lit(environment))
        sort_key = F.when(precedence.isNotNull(), F.struct(precedence, "entry_id"))
        agg_exprs.append(
            F.max_by(F.coalesce("val", F.lit("None")), sort_key).alias(environment)
        )
    env_values = F.array(*ENVIRONMENTS)
    drift = F.when(F.size(F.array_compact(env_values)) < len(ENVIRONMENTS), "missing")
    drifted_df = (
        keyed_df.groupBy("var_key")
        .agg(*agg_exprs)
        .filter(F.size(F.array_distinct(env_values)) > 1)
    )
    return drifted_df.withColumn("drift", drift.otherwise("different"))


def resolve_connections(entries_df: DataFrame, environment: str) -> DataFrame:
    """Return the connections for ``environment``, applying its overrides and substituting its name for ``{ENV}``."""
    applicable_df = entries_df.filter(
        F.col("environments").isNull() | F.array_contains("environments", environment)
    )
    overridden_df = applicable_df.withColumns(
        {
            name: F.coalesce(f"{environment}_config.{name}", name)
            for name in _OVERRIDABLE_FIELDS
        }
    )
    text_cols = [
        F.replace(name, F.lit("{ENV}"), F.lit(environment)).alias(name)
        for name in _TEXT_FIELDS
    ]
    return overridden_df.select("entry_id", *text_cols, "port")


def validate_connections(connections_df: DataFrame) -> DataFrame:
    """Add ``issues``, a comma-separated list of failed checks, and ``valid``, which is true if all checks pass."""

    def is_missing_required(name: str) -> Column:
        conn_types = [
            conn_type
            for conn_type, required_fields in REQUIRED_FIELDS.items()
            if name in required_fields
        ]
        return F.col("conn_type").isin(conn_types) & is_null_or_empty(F.col(name))

    checks = {
        "missing_conn_id": is_null_or_empty(F.col("conn_id")),
        "missing_conn_type": is_null_or_empty(F.col("conn_type")),
        "bad_conn_id": F.col("conn_id").rlike("[^A-Za-z0-9_]"),
        **{
            f"missing_{name}": is_missing_required(name)
            for name in ("host", "schema_name", "login", "password")
        },
        "missing_extra": (F.col("conn_type") == GCP_CONN_TYPE)
        & F.col("extra").isNull(),
    }
    issues = F.concat_ws(
        ",", *[F.when(condition, issue) for issue, condition in checks.items()]
    )
    return connections_df.withColumn("issues", issues).withColumn(
        "valid", F.col("issues") == ""
    )


def split_connections(
    connections_df: DataFrame, accepted_table: Table, rejected_table: Table
) -> DataFrame:
    """Write valid connections to ``accepted_table`` and invalid ones, with their issues, to ``rejected_table``.

    Returns all connections with their validation results.
    """
    validated_df = validate_connections(connections_df)
    run_concurrently(
        connections_df.sparkSession,
        [
            lambda: accepted_table.replace(
                validated_df.filter("valid").drop("valid", "issues")
            ),
            lambda: rejected_table.replace(
                validated_df.filter(~F.col("valid")).drop("valid")
            ),
        ],
    )
    return validated_df


def import_connections(
    entries_df: DataFrame,
    target: Table,
    rejected_table: Table,
    options: ImportOptions,
    only: str | None = None,
) -> ImportReport:
    """Upsert an environment's valid connections and overwrite ``rejected_table`` with the invalid ones.

    Set ``only`` to import a single connection ID. Entries apply in file order, so duplicate IDs resolve to the first
    entry, or to the last if overwriting is enabled.
    """
    resolved_df = resolve_connections(entries_df, options.environment)
    validated_df = validate_connections(
        resolved_df if only is None else resolved_df.filter(F.col("conn_id") == only)
    )
    valid_df = validated_df.filter("valid").drop("valid", "issues")
    deduplicated_df = top_row_per_key(
        valid_df, ["conn_id"], F.col("entry_id"), lowest=not options.overwrite
    )
    tasks = [
        lambda: _upsert_entries(
            validated_df, deduplicated_df, target, "conn_id", options
        )
    ]
    if not options.dry_run:
        tasks.append(
            lambda: rejected_table.replace(
                validated_df.filter(~F.col("valid")).drop("valid", "password")
            )
        )
    return run_concurrently(target.spark, tasks)[0]


@dataclass(frozen=True)
class MigrationReport:
    """Migration counts and the migrated rows. A connection is ``successful`` unless its ``extra`` fails to parse."""

    processed: int
    successful: int
    migrated: DataFrame = field(repr=False)


def convert_connections(
    entries_df: DataFrame, legacy_types: Mapping[str, str] = LEGACY_CONN_TYPES
) -> DataFrame:
    """Replace legacy connection types, and backfill a missing ``project_id`` from ``project`` for GCP connections."""
    old_type = F.col("conn_type")
    extra = F.col("extra")
    settings = F.col("_settings")
    new_type = F.coalesce(
        *[F.when(old_type == old, new) for old, new in legacy_types.items()], old_type
    )
    has_legacy_project = documents.has_path(
        settings, "$.project"
    ) & ~documents.has_path(settings, "$.project_id")
    needs_backfill = (new_type == GCP_CONN_TYPE) & has_legacy_project
    status = (
        F.when(extra.isNull(), "none")
        .when(settings.isNull(), "unreadable")
        .when(needs_backfill, "backfilled")
    )
    project = F.when(needs_backfill, documents.get_variant(settings, "$.project"))
    converted_cols = {
        "conn_type": new_type,
        "extra": F.when(
            needs_backfill, documents.prepend_key(extra, "project_id", project)
        ).otherwise(extra),
        "recoded": ~new_type.eqNullSafe(old_type),
        "extra_status": status.otherwise("unchanged"),
        "project_id": documents.string_at(
            project.otherwise(documents.get_variant(settings, "$.project_id"))
        ),
    }
    return (
        entries_df.withColumn("_settings", documents.parse_json_object(extra))
        .withColumns(converted_cols)
        .drop("_settings")
    )


def migrate_connections(
    entries_df: DataFrame,
    output_folder: str,
    legacy_types: Mapping[str, str] = LEGACY_CONN_TYPES,
    dry_run: bool = False,
) -> MigrationReport:
    """Convert the connections and write them, with all their fields, as JSON Lines."""
    migrated_df = convert_connections(entries_df, legacy_types)
    if not dry_run:
        exports.write_json(migrated_df, output_folder)
        migrated_df = exports.read_json(
            entries_df.sparkSession, output_folder, migrated_df.schema
        )
    processed_count, success_count = migrated_df.agg(
        F.count("*"), F.count_if(F.col("extra_status") != "unreadable")
    ).first()
    report = MigrationReport(processed_count, success_count, migrated_df)
    log.info("%s", report)
    return report
