"""Command-line interface: ``python -m tidemill <command>``. Schedulers can rely on the exit status of each command."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemill.errors import SourceUnavailable, TidemillError
from tidemill.jobs import daily_load, reporting, settings, snapshots, sync
from tidemill.jobs.delivery import Destinations
from tidemill.operators.reports import REPORT_TYPES
from tidemill.plans import all_plans
from tidemill.session import create_session
from tidemill.sources.buckets import read_objects
from tidemill.sources.datasets import load
from tidemill.sources.jdbc import Database, DatabaseTable
from tidemill.sources.tables import Namespace

Arguments = argparse.Namespace


def _get_namespace(spark: SparkSession, arguments: Arguments) -> Namespace:
    return Namespace(spark, arguments.namespace, arguments.location)


def _load_objects(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return (
        read_objects(spark, arguments.bucket)
        if arguments.bucket
        else load(spark, arguments.data, "bucket_objects")
    )


def _get_source_table(
    spark: SparkSession, arguments: Arguments
) -> DatabaseTable | None:
    if not arguments.source_table:
        return None
    database = Database.from_settings(
        spark, "spark.tidemill.source.jdbc.url"
    ) or Database.from_settings(spark)
    if not database:
        raise SourceUnavailable(
            "--source-table needs the setting spark.tidemill.source.jdbc.url"
        )
    return database.table(arguments.source_table)


def _load_bookings(
    spark: SparkSession, arguments: Arguments
) -> DataFrame | DatabaseTable:
    return _get_source_table(spark, arguments) or load(
        spark, arguments.data, "etl_source"
    )


def _build_destinations(spark: SparkSession, arguments: Arguments) -> Destinations:
    return Destinations.named(
        _get_namespace(spark, arguments), arguments.table, arguments.export_root
    )


def _build_import_options(arguments: Arguments) -> settings.ImportOptions:
    return settings.ImportOptions(
        arguments.environment,
        arguments.force,
        arguments.skip_existing,
        arguments.dry_run,
    )


def _load_revision(
    spark: SparkSession, arguments: Arguments, table_name: str
) -> DataFrame:
    entries = load(spark, arguments.data, table_name)
    return entries.filter(entries.revision == arguments.revision)


def run_plan(spark: SparkSession, arguments: Arguments) -> bool:
    """Run a ready-made plan, and show its result or write it as Parquet."""
    result_df = all_plans()[arguments.plan](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)
    return True


def run_daily_load(spark: SparkSession, arguments: Arguments) -> bool:
    """Load one day of bookings."""
    bookings = _load_bookings(spark, arguments)
    destinations = _build_destinations(spark, arguments)
    print(
        daily_load.run_daily_load(
            arguments.date, _load_objects(spark, arguments), bookings, destinations
        )
    )
    return True


def run_backfill(spark: SparkSession, arguments: Arguments) -> bool:
    """Load a range of days of bookings."""
    sources = _load_objects(spark, arguments), _load_bookings(spark, arguments)
    daily_summary_df = daily_load.run_backfill(
        *sources,
        _build_destinations(spark, arguments),
        arguments.first,
        arguments.last,
        arguments.resume,
    )
    daily_summary_df.groupBy("source", "record_count_match").sum(
        "input_rows", "output_rows"
    ).show()
    return True


def run_sync(spark: SparkSession, arguments: Arguments) -> bool:
    """Sync one day."""
    source = _get_source_table(spark, arguments) or (
        lambda: load(spark, arguments.data, "sync_source")
    )
    print(
        sync.run_sync(
            arguments.date,
            source,
            _load_objects(spark, arguments),
            _build_destinations(spark, arguments),
        )
    )
    return True


def run_report(spark: SparkSession, arguments: Arguments) -> bool:
    """Publish revenue reports."""
    details_df = load(spark, arguments.data, "etl_source").withColumnRenamed(
        "revenue", "value"
    )
    published_df = reporting.publish_reports(
        details_df, arguments.type, arguments.output, arguments.dates
    )
    published_df.groupBy("report_period").count().orderBy("report_period").show()
    return True


def run_backup(spark: SparkSession, arguments: Arguments) -> bool:
    """Take a snapshot of stored tables."""
    tables = {
        name: _get_namespace(spark, arguments).table(name).read()
        for name in arguments.tables
    }
    print(
        snapshots.create_snapshot(
            tables,
            arguments.backups,
            arguments.environment,
            arguments.type,
            arguments.now,
        )
    )
    return True


def run_restore(spark: SparkSession, arguments: Arguments) -> bool:
    """Restore stored tables from a snapshot, by default the latest."""
    report = snapshots.restore_snapshot(
        arguments.backups,
        _get_namespace(spark, arguments),
        arguments.id,
        arguments.near,
        arguments.tables,
        arguments.dry_run,
    )
    print(report)
    return not report.critical_failure


def run_import_variables(spark: SparkSession, arguments: Arguments) -> bool:
    """Import a release of variables into an environment's store."""
    entries = _load_revision(spark, arguments, "variable_defs")
    namespace = _get_namespace(spark, arguments)
    print(
        settings.import_variables(
            entries, namespace.table("variables"), _build_import_options(arguments)
        )
    )
    return True


def run_import_connections(spark: SparkSession, arguments: Arguments) -> bool:
    """Import a release of connections into an environment's store."""
    entries = _load_revision(spark, arguments, "connection_defs")
    namespace = _get_namespace(spark, arguments)
    tables = namespace.table("connections"), namespace.table("rejected_connections")
    print(
        settings.import_connections(
            entries, *tables, _build_import_options(arguments), arguments.only
        )
    )
    return True


def _build_parser() -> argparse.ArgumentParser:
    data_args, namespace_args, load_args, import_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data_args.add_argument(
        "--data", required=True, help="folder of the platform's Parquet tables"
    )
    namespace_args.add_argument(
        "--namespace", required=True, help="catalog namespace of the stored tables"
    )
    namespace_args.add_argument(
        "--location", help="folder of the namespace, if it has to be created"
    )
    load_args.add_argument("--table", required=True, help="name of the warehouse table")
    load_args.add_argument(
        "--export-root", required=True, help="folder of the dated CSV exports"
    )
    load_args.add_argument(
        "--bucket",
        help="folder of delivered files, to use instead of the bucket listing",
    )
    load_args.add_argument(
        "--source-table",
        help="database table to read over JDBC, instead of its Parquet copy",
    )
    import_args.add_argument(
        "--environment", required=True, choices=settings.ENVIRONMENTS
    )
    import_args.add_argument("--revision", required=True, type=int)
    for flag in ("--force", "--skip-existing", "--dry-run"):
        import_args.add_argument(flag, action="store_true")

    parser = argparse.ArgumentParser(prog="tidemill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="List the ready-made plans.")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    plan_parser = add_command("run", run_plan, data_args)
    plan_parser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    plan_parser.add_argument("--output")
    add_command(
        "daily-load", run_daily_load, data_args, namespace_args, load_args
    ).add_argument("date", type=date.fromisoformat)
    add_command("sync", run_sync, data_args, namespace_args, load_args).add_argument(
        "date", type=date.fromisoformat
    )
    backfill_parser = add_command(
        "backfill", run_backfill, data_args, namespace_args, load_args
    )
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the days that are already reconciled",
    )
    report_parser = add_command("report", run_report, data_args)
    report_parser.add_argument("type", choices=REPORT_TYPES)
    report_parser.add_argument("--output", required=True)
    report_parser.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="a day of each period; by default all",
    )
    backup_parser = add_command("backup", run_backup, namespace_args)
    backup_parser.add_argument("tables", nargs="+")
    backup_parser.add_argument(
        "--backups", required=True, help="folder of the snapshots"
    )
    backup_parser.add_argument(
        "--environment", required=True, choices=settings.ENVIRONMENTS
    )
    backup_parser.add_argument("--type", default="full", choices=snapshots.BACKUP_TYPES)
    backup_parser.add_argument("--now", type=datetime.fromisoformat)
    restore_parser = add_command("restore", run_restore, namespace_args)
    restore_parser.add_argument(
        "--backups", required=True, help="folder of the snapshots"
    )
    snapshot_group = restore_parser.add_mutually_exclusive_group()
    snapshot_group.add_argument("--id")
    snapshot_group.add_argument("--near", type=date.fromisoformat)
    restore_parser.add_argument("--tables", nargs="+")
    restore_parser.add_argument("--dry-run", action="store_true")
    add_command(
        "import-variables", run_import_variables, data_args, namespace_args, import_args
    )
    add_command(
        "import-connections",
        run_import_connections,
        data_args,
        namespace_args,
        import_args,
    ).add_argument("--only", metavar="ID")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:26} {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    try:
        return 0 if arguments.action(create_session(), arguments) else 1
    except TidemillError as error:
        logging.getLogger("tidemill").error("%s", error)
        return 1
