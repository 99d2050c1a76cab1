"""Test each plan against its reference SQL query or its documented error bound."""

from __future__ import annotations

import importlib

import pytest

from tests.support import collect_sorted_rows, run_duckdb_sql
from tidemill.plans import backups, metrics
from tidemill.plans.metrics_sql import SERIES

INEXACT_PLANS = {"metadata_backup", "approx_percentiles", "approx_series_counts"}


def test_backup_row_counts_match_source(spark, data_dir):
    row_counts = {
        name: run_duckdb_sql(data_dir, f"SELECT count(*) FROM {name}")[0][0].as_py()
        for name in backups.BACKUP_TABLES
    }
    backup_ids = {
        "full": "backup_prod_full_20240401_000000",
        "incremental": "backup_prod_incremental_20240402_000000",
    }
    expected = [
        (backup_ids[backup_type], name, backup_type, row_count)
        for backup_type in backup_ids
        for name, row_count in row_counts.items()
    ]
    entries = collect_sorted_rows(backups.metadata_backup(spark, data_dir))
    assert [entry[:4] for entry in entries] == sorted(
        [(backup_ids["full"], "all", "schema", None), *expected]
    )
    assert all(entry[4] > 0 for entry in entries)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_groups = run_duckdb_sql(
        data_dir,
        """SELECT metric, ts::DATE AS day, list(value) AS "values" FROM metric_samples
           WHERE isfinite(value) AND regexp_matches(metric, '_(seconds|utilization)$') GROUP BY ALL ORDER BY 1, 2""",
    ).to_pylist()
    actual_rows = collect_sorted_rows(metrics.approx_percentiles(spark, data_dir))
    for group, (metric, day, count, *percentiles) in zip(
        exact_groups, actual_rows, strict=True
    ):
        assert (metric, day, count) == (
            group["metric"],
            group["day"],
            len(group["values"]),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                sum(value < estimate for value in group["values"])
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in group["values"])
                >= (quantile - 0.001) * count - 1
            )


def test_approx_series_counts_are_within_five_percent(spark, data_dir):
    exact_groups = run_duckdb_sql(
        data_dir,
        f"""SELECT environment, ts::DATE AS day, count(*) AS samples, count(DISTINCT ({SERIES})) AS series,
                   count(DISTINCT (deployment, instance)) AS pods
            FROM metric_samples GROUP BY environment, ROLLUP (day) ORDER BY 1, 2 NULLS LAST""",
    ).to_pylist()
    for group, actual_row in zip(
        exact_groups,
        collect_sorted_rows(metrics.approx_series_counts(spark, data_dir)),
        strict=True,
    ):
        assert actual_row[:3] == (group["environment"], group["day"], group["samples"])
        assert actual_row[3:] == pytest.approx(
            (group["series"], group["pods"]), rel=0.05, abs=2
        )
