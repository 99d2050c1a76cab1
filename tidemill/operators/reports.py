"""Build weekly, monthly and quarterly reports for any number of periods at once.

The input ``details`` DataFrame has a unique ``id``, a ``data_date`` and a ``value``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions import dates
from tidemill.functions.values import nan_to_null, percent_change, percent_of
from tidemill.operators.frames import create_summary_df, union_all
from tidemill.operators.ordering import forward_fill, id_block_order

NO_DATA_MESSAGE = "No data available for this period"


def _with_share(
    details: DataFrame, statistics: DataFrame, output_col: str
) -> DataFrame:
    """Add each value as a percentage of its period total. Totals have one row per period, so they are broadcast."""
    joined_df = details.join(
        F.broadcast(statistics.select("report_period", "Total")), "report_period"
    )
    return joined_df.withColumn(
        output_col, percent_of(F.col("value"), F.col("Total"))
    ).drop("Total")


def _with_growth(
    details: DataFrame, day_order: Column, previous_col: str, growth_col: str
) -> DataFrame:
    """Add the previous value within the period, ordered by ``day_order`` and id, and the percent change from it."""
    # Encode nulls as NaN so that the forward fill propagates them too. The input values never contain NaN.
    encoded_value = F.coalesce("value", F.lit(float("nan")))
    lagged_df = forward_fill(
        details,
        ["report_period"],
        [day_order, *id_block_order(F.col("id"))],
        encoded_value,
        previous_col,
    )
    lagged_df = lagged_df.withColumn(previous_col, nan_to_null(F.col(previous_col)))
    return lagged_df.withColumn(
        growth_col, percent_change(F.col("value"), F.col(previous_col))
    )


def _build_weekly_report(details: DataFrame, statistics: DataFrame) -> DataFrame:
    with_weekday_df = details.withColumn(
        "day_of_week", dates.day_name(F.col("data_date"))
    )
    shares_df = _with_share(with_weekday_df, statistics, "weekly_pct")
    summary_df = statistics.unpivot(
        "report_period", ["Total", "Average", "Min", "Max"], "metric", "value"
    )
    columns = [
        "report_period",
        "id",
        "metric",
        "data_date",
        "day_of_week",
        "value",
        "weekly_pct",
    ]
    return union_all([shares_df, summary_df]).select(columns)


def _build_monthly_report(details: DataFrame, _statistics: DataFrame) -> DataFrame:
    """Build the monthly report. ``week_of_month`` holds the ISO week of the year, and growth follows that order."""
    week = F.weekofyear("data_date").alias("week_of_month")
    with_week_df = details.select("report_period", "id", "data_date", week, "value")
    return _with_growth(
        with_week_df,
        F.col("week_of_month") * 32 + F.dayofmonth("data_date"),
        "prev_week_value",
        "wow_growth",
    )


def _build_quarterly_report(details: DataFrame, statistics: DataFrame) -> DataFrame:
    with_month_df = details.select(
        "report_period", "id", "data_date", F.month("data_date").alias("month"), "value"
    )
    growth_df = _with_growth(
        with_month_df, F.col("data_date"), "prev_month_value", "mom_growth"
    )
    return _with_share(growth_df, statistics, "pct_of_quarter")


@dataclass(frozen=True)
class ReportType:
    """A report type's period truncation (for a Column and for a Python date) and its report builder."""

    period_column: Callable[[Column], Column]
    period_of: Callable[[date], date]
    compute: Callable[[DataFrame, DataFrame], DataFrame]
    longest_days: int

    def next_period(self, period: date) -> date:
        return self.period_of(period + timedelta(days=self.longest_days))

    def periods_between(self, start_date: date, end_date: date) -> list[date]:
        periods = [self.period_of(start_date)]
        while periods[-1] < self.period_of(end_date):
            periods.append(self.next_period(periods[-1]))
        return periods


REPORT_TYPES = {
    "weekly": ReportType(
        dates.sunday_of,
        lambda day: day - timedelta(days=day.isoweekday() % 7),
        _build_weekly_report,
        7,
    ),
    "monthly": ReportType(
        lambda date_col: F.trunc(date_col, "month"),
        lambda day: day.replace(day=1),
        _build_monthly_report,
        31,
    ),
    "quarterly": ReportType(
        lambda date_col: F.trunc(date_col, "quarter"),
        lambda day: date(day.year, (day.month - 1) // 3 * 3 + 1, 1),
        _build_quarterly_report,
        92,
    ),
}


def assign_periods(
    details: DataFrame, report_type: str, periods: Sequence[date] | None = None
) -> DataFrame:
    """Add the period start date as ``report_period``, dropping rows with no date and replacing NaN with null."""
    report_spec = REPORT_TYPES[report_type]
    assigned_df = details.filter(F.col("data_date").isNotNull()).select(
        report_spec.period_column(F.col("data_date")).alias("report_period"),
        "id",
        "data_date",
        nan_to_null(F.col("value").cast("double")).alias("value"),
    )
    if periods is None:
        return assigned_df
    # Also filter on the stored date column, since that predicate can be pushed down to the source.
    in_date_range = (
        F.col("data_date").between(min(periods), report_spec.next_period(max(periods)))
        if periods
        else F.lit(False)
    )
    return assigned_df.filter(in_date_range & F.col("report_period").isin(*periods))


def period_statistics(assigned_df: DataFrame) -> DataFrame:
    """Return each period's row count (``details``) and its total, average, minimum and maximum value."""
    return assigned_df.groupBy("report_period").agg(
        F.count("*").alias("details"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("Total"),
        F.avg("value").alias("Average"),
        F.min("value").alias("Min"),
        F.max("value").alias("Max"),
    )


def build_reports(
    assigned_df: DataFrame,
    statistics: DataFrame,
    report_type: str,
    empty_periods: Sequence[date],
) -> DataFrame:
    """Build the report rows for all periods, with one placeholder ``message`` row for each of ``empty_periods``."""
    spark = assigned_df.sparkSession
    no_data_df = create_summary_df(
        spark,
        [(period, NO_DATA_MESSAGE) for period in empty_periods],
        "report_period date, message string",
    )
    report_df = union_all(
        [REPORT_TYPES[report_type].compute(assigned_df, statistics), no_data_df]
    )
    return report_df.select(
        "report_period", F.lit(report_type).alias("report_type"), *report_df.columns[1:]
    )


def period_growth(
    bookings: DataFrame, group_col: str = "region", fiscal_start_month: int = 1
) -> DataFrame:
    """Compute revenue, profit, revenue share and period-over-period growth by week, month and quarter.

    Bookings are aggregated by day once, then rolled up to the three grains. Weeks start on Monday.
    """
    revenue, cost = (
        F.coalesce(nan_to_null(F.col(name)), F.lit(0.0)) for name in ("revenue", "cost")
    )
    daily_df = (
        bookings.filter(F.col("data_date").isNotNull())
        .groupBy("data_date", group_col)
        .agg(F.sum(revenue).alias("revenue"), F.sum(revenue - cost).alias("profit"))
        .withColumn("grain", F.explode(F.lit(["week", "month", "quarter"])))
    )

    def truncate_to_grain(date_col: Column) -> Column:
        return F.call_function("trunc", date_col, F.col("grain"))

    periods_df = daily_df.groupBy(
        "grain", truncate_to_grain(F.col("data_date")).alias("period_start"), group_col
    ).agg(
        F.round(F.sum("revenue"), 2).alias("revenue"),
        F.round(F.sum("profit"), 2).alias("profit"),
    )
    # One row per period, so this is small enough to broadcast.
    totals_df = periods_df.groupBy("grain", "period_start").agg(
        F.round(F.sum("revenue"), 2).alias("total")
    )
    period_window = Window.partitionBy("grain", group_col).orderBy("period_start")
    is_consecutive = F.lag("period_start").over(period_window) == truncate_to_grain(
        F.date_sub("period_start", 1)
    )
    fiscal_period = dates.fiscal_quarter(F.col("period_start"), fiscal_start_month)
    return periods_df.join(F.broadcast(totals_df), ["grain", "period_start"]).select(
        "grain",
        "period_start",
        group_col,
        fiscal_period["fiscal_year"].alias("fiscal_year"),
        fiscal_period["fiscal_quarter"].alias("fiscal_quarter"),
        "revenue",
        "profit",
        F.try_divide("profit", "revenue").alias("profit_margin"),
        percent_of(F.col("revenue"), F.col("total")).alias("share_pct"),
        percent_change(
            F.col("revenue"),
            F.when(is_consecutive, F.lag("revenue").over(period_window)),
        ).alias("growth_pct"),
    )
