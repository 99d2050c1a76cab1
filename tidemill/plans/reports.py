"""Plans for booking reports and for the date and path column functions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import dates, documents, paths
from tidemill.functions.values import evaluate_once
from tidemill.jobs import reporting
from tidemill.operators import consignments
from tidemill.operators.reports import period_growth
from tidemill.operators.scans import scan_groups
from tidemill.scratch import new_scratch_path
from tidemill.sources.datasets import load

REVENUE_BY_REGION = """
    SELECT region, :month_start AS month_start, :month_end AS month_end, count(*) AS row_count,
           round(sum(nanvl(revenue, NULL)), 2) AS revenue
    FROM IDENTIFIER(:bookings)
    WHERE data_date BETWEEN :month_start AND :month_end
    GROUP BY region
"""


def _publish_revenue_reports(
    spark: SparkSession, data_dir: str, report_type: str
) -> DataFrame:
    details_df = load(spark, data_dir, "etl_source").withColumnRenamed(
        "revenue", "value"
    )
    published_df = reporting.publish_reports(
        details_df, report_type, new_scratch_path(spark, "published")
    )
    return published_df.drop("report_generation_time")


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly revenue reports with day names, percentages of the weekly total, and four summary rows."""
    return _publish_revenue_reports(spark, data_dir, "weekly")


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly revenue reports with week numbers and row-over-row growth."""
    return _publish_revenue_reports(spark, data_dir, "monthly")


def quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quarterly revenue reports with month numbers, row-over-row growth, and percentages of the total."""
    return _publish_revenue_reports(spark, data_dir, "quarterly")


def month_to_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date revenue by region for each of three run dates."""
    run_dates = [date(2024, 2, 15), date(2024, 2, 29), date(2024, 12, 31)]
    return reporting.run_month_to_date_report(
        REVENUE_BY_REGION, {"bookings": load(spark, data_dir, "etl_source")}, run_dates
    )


def period_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional revenue, profit, share and growth by week, month and quarter (fiscal year starts in July)."""
    return period_growth(
        load(spark, data_dir, "etl_source"), "region", fiscal_start_month=7
    )


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each account's bookings, ordered by date and ID, into consignments with a capacity of 50 units."""
    return scan_groups(
        load(spark, data_dir, "etl_source").select(
            "account_id", "data_date", "id", "quantity"
        ),
        keys=["account_id"],
        order=[F.asc_nulls_last("data_date"), F.asc("id")],
        step=consignments.pack,
        schema=consignments.PACKED_SCHEMA,
        shortcut=consignments.packing_shortcut,
        capacity=50,
    )


def date_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reformat each booking's ship date, add and subtract five days, and derive its month start and end."""
    ship_date = F.col("ship_date")
    return load(spark, data_dir, "etl_source").select(
        "id",
        dates.reformat_date(
            ship_date, dates.LENIENT_ISO_DATE_FORMAT, "MM/dd/yyyy"
        ).alias("reformatted"),
        dates.add_days(ship_date, 5).alias("plus_5_days"),
        dates.subtract_days(ship_date, 5).alias("minus_5_days"),
        dates.month_start(ship_date).alias("month_start"),
        dates.month_end(ship_date).alias("month_end"),
    )


def fiscal_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal quarter of each booking's ship date, for fiscal years starting in January and in July."""
    ship_dates_df = load(spark, data_dir, "etl_source").select(
        "id", dates.parse_date(F.col("ship_date")).alias("day")
    )
    calendars_df = ship_dates_df.withColumn("start_month", F.explode(F.lit([1, 7])))
    quarters_df = calendars_df.withColumn(
        "fiscal", dates.fiscal_quarter(F.col("day"), F.col("start_month"))
    )
    return quarters_df.select("id", "start_month", "fiscal.*")


def _load_runs_with_settings(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    """Load DAG runs whose JSON ``conf`` has a string value for all ``keys``, and extract those values as columns."""
    runs_df = load(spark, data_dir, "dag_runs").filter(F.col("conf").isNotNull())
    parsed_df = runs_df.withColumn(
        "settings", evaluate_once(documents.parse_json_object(F.col("conf")))
    )
    setting_columns = {
        key: documents.string_at(F.col("settings"), f"$.{key}") for key in keys
    }
    return parsed_df.withColumns(setting_columns).dropna(subset=keys)


def date_range_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each run's configured date range into one row per day."""
    exploded_days = F.posexplode(dates.date_range(F.col("start"), F.col("end"))).alias(
        "position", "day_text"
    )
    days_df = _load_runs_with_settings(spark, data_dir, "start", "end").select(
        "id", exploded_days
    )
    return days_df.withColumn("position", F.col("position") + 1)


def object_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URIs of each run's object and its date-based output prefix."""
    bucket = F.col("bucket")
    return _load_runs_with_settings(spark, data_dir, "bucket", "path").select(
        "id",
        paths.object_uri(bucket, F.col("path")).alias("uri"),
        paths.object_uri(
            bucket, paths.dated_prefix_column("processed", F.col("execution_date"))
        ).alias("dated_folder"),
    )
