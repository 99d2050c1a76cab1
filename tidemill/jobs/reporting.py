"""Run user-supplied report SQL and publish periodic reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.clock import to_utc
from tidemill.jobs.scripts import run_query
from tidemill.operators.frames import repartition_by_day, create_summary_df, union_all
from tidemill.operators.reports import (
    REPORT_TYPES,
    assign_periods,
    build_reports,
    period_statistics,
)
from tidemill.sources.exports import write_csv_by_day


def run_month_to_date_report(
    sql: str, tables: Mapping[str, DataFrame], run_dates: Sequence[date]
) -> DataFrame:
    """Run the report SQL for each run date and union the results.

    The run date is bound to ``:date`` and ``:month_end``, and the first day of its month to ``:month_start``.
    """
    spark = next(iter(tables.values())).sparkSession

    def run_for_date(run_date: date) -> DataFrame:
        parameters = {
            "date": run_date,
            "month_start": run_date.replace(day=1),
            "month_end": run_date,
        }
        return run_query(spark, sql, parameters, tables).select(
            F.lit(run_date).alias("run_date"), "*"
        )

    return union_all(map(run_for_date, run_dates))


def publish_reports(
    details_df: DataFrame,
    report_type: str,
    output_folder: str,
    run_dates: Sequence[date] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Publish a report for each run date's period, or by default for every period that ``details_df`` spans.

    Each report is written to ``reports/<type>/YYYY/MM/DD/``, using the period's start date, and overwrites any
    previous output there. Returns the published rows.
    """
    if report_type not in REPORT_TYPES:
        raise ValueError(
            f"report_type must be one of {list(REPORT_TYPES)}, not {report_type!r}"
        )
    report_spec = REPORT_TYPES[report_type]
    periods = (
        None
        if run_dates is None
        else sorted({report_spec.period_of(run_date) for run_date in run_dates})
    )
    assigned_df = assign_periods(details_df, report_type, periods)
    stats_df = period_statistics(assigned_df)
    stats_rows = stats_df.collect()
    row_counts = {row.report_period: row.details for row in stats_rows}
    if periods is None:
        periods = (
            report_spec.periods_between(min(row_counts), max(row_counts))
            if row_counts
            else []
        )
    empty_periods = [period for period in periods if period not in row_counts]
    summary_df = create_summary_df(
        details_df.sparkSession, stats_rows, stats_df.schema.toDDL()
    )
    report_df = build_reports(
        assigned_df, summary_df, report_type, empty_periods
    ).withColumn("report_generation_time", F.lit(to_utc(now)))
    partitioned_df = repartition_by_day(
        report_df, "report_period", row_counts | dict.fromkeys(empty_periods, 1)
    )
    return write_csv_by_day(
        partitioned_df,
        "report_period",
        f"{output_folder}/reports/{report_type}",
        periods,
    )
