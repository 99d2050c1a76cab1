"""Plans for the daily load, the hourly sync, and related file ingestion and export tasks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import date_sequence
from tidemill.functions.paths import dated_prefix_column
from tidemill.jobs import daily_load, loading, sync
from tidemill.jobs.delivery import Destinations
from tidemill.operators import inventory
from tidemill.operators.frames import union_all
from tidemill.operators.profiles import count_values
from tidemill.scratch import new_scratch_path
from tidemill.sources import exports
from tidemill.sources.datasets import load
from tidemill.sources.files import read_csv_with_headers
from tidemill.sources.tables import Namespace

RUN_DATE = date(2024, 2, 29)


def _build_destinations(
    spark: SparkSession, table_name: str, export_root: str
) -> Destinations:
    namespace = Namespace.scratch(spark, table_name)
    return Destinations.named(
        namespace, table_name, f"{namespace.location}/{export_root}"
    )


def daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one day of bookings into three destinations, and return what the warehouse then holds."""
    destinations = _build_destinations(spark, "bookings", "processed")
    objects_df = load(spark, data_dir, "bucket_objects")
    source_df = load(spark, data_dir, "etl_source")
    daily_load.run_daily_load(RUN_DATE, objects_df, source_df, destinations)
    return destinations.warehouse.read().drop("etl_process_timestamp")


def daily_etl_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every date present in either source and return the daily reconciliation results."""
    objects_df = load(spark, data_dir, "bucket_objects")
    source_df = load(spark, data_dir, "etl_source")
    destinations = _build_destinations(spark, "bookings", "processed")
    return daily_load.run_backfill(objects_df, source_df, destinations).drop(
        "success_rate"
    )


def hourly_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync one day from the database, and return what the warehouse then holds."""
    destinations = _build_destinations(spark, "synced", "processed/data")
    objects_df = load(spark, data_dir, "bucket_objects")
    sync.run_sync(
        RUN_DATE, lambda: load(spark, data_dir, "sync_source"), objects_df, destinations
    )
    return destinations.warehouse.read()


def sync_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync one day with the source table missing, forcing a fallback to the landing files."""
    destinations = _build_destinations(spark, "synced", "processed/data")
    missing_source = destinations.warehouse.namespace.table("sync_source")
    sync.run_sync(
        RUN_DATE,
        missing_source.read,
        load(spark, data_dir, "bucket_objects"),
        destinations,
    )
    return destinations.warehouse.read()


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered files against the source database for each day."""
    return daily_load.reconcile_deliveries(
        load(spark, data_dir, "bucket_objects"), load(spark, data_dir, "etl_source")
    )


def file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into one table with an inferred schema and profile its columns."""
    parsed_csv = read_csv_with_headers(
        inventory.list_objects(
            load(spark, data_dir, "bucket_objects"), daily_load.RAW_ROOT
        )
    )
    loaded_df = (
        Namespace.scratch(spark, "landing").table("deliveries").replace(parsed_csv.rows)
    )
    column_name, file_count = (
        F.element_at(F.lit(list(values)), F.col("position"))
        for values in zip(*parsed_csv.file_counts.items())
    )
    profile_df = count_values(loaded_df).withColumns(
        {"column_name": column_name, "file_count": file_count.cast("bigint")}
    )
    return profile_df.select(
        "column_name",
        "data_type",
        "file_count",
        "row_count",
        "null_count",
        "distinct_count",
    )


def csv_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to a copy of the sync source table by column position and report rejected files."""
    target_table = Namespace.scratch(spark, "landing").table("sync_source")
    target_table.replace(load(spark, data_dir, "sync_source"))
    files_df = inventory.list_objects(
        load(spark, data_dir, "bucket_objects"), sync.LANDING_ROOT
    )
    results_df = loading.append_delimited(files_df, target_table, required=["id"])
    return results_df.withColumn(
        "target_rows", F.lit(target_table.count()).cast("bigint")
    )


def file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, record count and size in bytes of each CSV file in the bucket."""
    files_df = load(spark, data_dir, "bucket_objects").filter(
        F.col("object_name").endswith(".csv")
    )
    return loading.record_file_counts(
        files_df, Namespace.scratch(spark, "landing").table("file_results")
    )


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and recursive object counts and total size of each folder in the bucket."""
    return inventory.summarize_folders(load(spark, data_dir, "bucket_objects"))


def files_ready_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each daily prefix of the two feeds has the minimum file count, and when it was reached."""

    def build_expected_prefixes(
        root: str, start_date: date, end_date: date, min_objects: int
    ) -> DataFrame:
        dates_df = spark.range(0, 1, 1, 1).select(
            F.explode(date_sequence(start_date, end_date)).alias("day")
        )
        return dates_df.select(
            dated_prefix_column(root, F.col("day")).alias("prefix"),
            F.lit(min_objects).alias("min_objects"),
        )

    expected_dfs = [
        build_expected_prefixes(
            daily_load.RAW_ROOT, date(2024, 1, 1), date(2024, 12, 31), min_objects=1
        ),
        build_expected_prefixes(
            sync.LANDING_ROOT, date(2024, 2, 22), date(2024, 3, 6), min_objects=3
        ),
    ]
    return inventory.check_prefixes(
        load(spark, data_dir, "bucket_objects"), union_all(expected_dfs)
    )


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bookings as JSON Lines and read them back."""
    bookings_df = load(spark, data_dir, "etl_source")
    export_path = new_scratch_path(spark, "handover")
    exports.write_json(bookings_df, export_path)
    return exports.read_json(spark, export_path, bookings_df.schema)


def ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bookings as CSV sorted by date and id, and read them back with their row positions."""
    bookings_df = load(spark, data_dir, "etl_source").select(
        "id", "data_date", "region", "note"
    )
    export_path = new_scratch_path(spark, "ordered")
    exports.write_ordered_csv(bookings_df, ["data_date", "id"], export_path)
    return exports.read_ordered_csv(spark, export_path, bookings_df.schema).select(
        "id", "position", *bookings_df.columns[1:]
    )
