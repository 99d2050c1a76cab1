"""End-to-end tests for the daily load, backfill, sync and reporting jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tests.support import assert_same_rows, time_at, bucket, collect_sorted_rows, table
from tidemill.jobs import reporting, sync
from tidemill.operators.frames import create_summary_df
from tidemill.operators.reports import NO_DATA_MESSAGE
from tidemill.sources.tables import Table

ONE, TWO, THREE = (date(2024, 3, day) for day in (1, 2, 3))


@pytest.fixture
def bookings(spark):
    rows = [
        dict(id=1, data_date=ONE),
        dict(id=2, data_date=TWO, revenue=float("nan"), cost=5.0, region="N/A"),
    ]
    return table(spark, "etl_source", [*rows, dict(id=3, data_date=THREE), dict(id=4)])


def details(spark, rows):
    return create_summary_df(spark, rows, "id long, data_date date, value double")


def test_weekly_reports_handle_empty_and_nan_only_weeks(spark, tmp_path):
    rows = [
        (1, date(2024, 3, 2), 1.0),
        (2, date(2024, 2, 25), 3.0),
        (3, date(2024, 3, 10), float("nan")),
        (4, None, 9.0),
    ]
    reports_df = reporting.publish_reports(
        details(spark, rows), "weekly", str(tmp_path), now=time_at()
    )
    first_week = date(2024, 2, 25)
    empty_week = date(2024, 3, 3)
    nan_week = date(2024, 3, 10)
    metrics = ["Total", "Average", "Min", "Max"]
    assert_same_rows(
        collect_sorted_rows(
            reports_df,
            "report_period",
            "day_of_week",
            "metric",
            "value",
            "weekly_pct",
            "message",
        ),
        [
            (first_week, "Saturday", None, 1.0, 25.0, None),
            (first_week, "Sunday", None, 3.0, 75.0, None),
            *[
                (first_week, None, metric, value, None, None)
                for metric, value in zip(metrics, [4.0, 2.0, 1.0, 3.0])
            ],
            (empty_week, None, None, None, None, NO_DATA_MESSAGE),
            (nan_week, "Sunday", None, None, None, None),
            *[
                (nan_week, None, metric, value, None, None)
                for metric, value in zip(metrics, [0.0, None, None, None])
            ],
        ],
    )
    assert set(collect_sorted_rows(reports_df, "report_generation_time")) == {
        (time_at(),)
    }
    assert list((tmp_path / "reports/weekly/2024/03/03").glob("*.csv"))


def test_empty_input_produces_no_reports(spark, tmp_path):
    assert (
        reporting.publish_reports(
            details(spark, []), "quarterly", str(tmp_path)
        ).count()
        == 0
    )
