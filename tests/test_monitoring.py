"""Test time series functions and alert rules against brute-force references, and policies through to the outbox."""

from __future__ import annotations

import itertools
import json
import math
import random
from collections import defaultdict
from statistics import mean

import pytest

from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    collect_sorted_rows,
    sample,
    table,
)
from tidemill.monitoring import series, statistics
from tidemill.monitoring.series import RegexMatcher, Selector


def random_samples(
    seed: int, gap_seconds: list[float], samples_per_series: int
) -> list[dict]:
    rng, rows = random.Random(seed), []
    for instance, component in (("p", "x"), ("q", "x"), ("r", None)):
        for second in itertools.accumulate(
            rng.choices(gap_seconds, k=samples_per_series)
        ):
            value = rng.choice(
                [None, math.nan, math.inf, *[rng.randrange(40) / 4] * 12]
            )
            rows.append(
                sample("m", second, value, instance=instance, component=component)
            )
    return rows


def group_by_series(rows: list[dict]) -> dict[tuple, list[tuple[float, float, float]]]:
    """Return (second, value, counter delta) for each series' finite samples, keeping the max value per timestamp."""
    max_values_by_series = defaultdict(dict)
    for row in rows:
        if row["value"] is not None and math.isfinite(row["value"]):
            points, second = (
                max_values_by_series[row["instance"], row["component"]],
                (row["ts"] - BASE_TIME).total_seconds(),
            )
            points[second] = max(row["value"], points.get(second, -math.inf))
    points_by_series = {}
    for key, points in max_values_by_series.items():
        sorted_points = sorted(points.items())
        pairs = zip(sorted_points, [sorted_points[0], *sorted_points])
        points_by_series[key] = [
            (second, value, value if value < previous else value - previous)
            for (second, value), (_, previous) in pairs
        ]
    return points_by_series


def test_align_counters_handles_resets(spark):
    rows = [sample("m", 10 * n, value) for n, value in enumerate([5.0, 8.0, 2.0, 4.0])]
    rows += [
        sample("m", 10, 1.0),
        sample("m", 300, math.nan),
        sample("m", 90_000, 10.0),
    ]
    aligned_df = series.align_counters(table(spark, "metric_samples", rows), 300)
    assert collect_sorted_rows(aligned_df, "window_start", "delta", "resets") == [
        (time_at(), 7.0, 1),
        (time_at(90_000), 6.0, 0),
    ]


def test_trailing_windows_match_python_reference(spark, many_small_pieces):
    rows = random_samples(1, [0, 0.000001, 100, 100, 200, 300, 1800, 3600, 7200], 150)
    samples_df = table(spark, "metric_samples", rows)
    window_sizes = {"a": 300, "b": 3600, "c": 7200, "d": 86400}
    expected_increases, expected_means = [], []
    for (instance, _), points in group_by_series(rows).items():
        for now, _, _ in points:
            windows = {
                size: [
                    point for point in points if 0 <= round(now - point[0], 6) < size
                ]
                for size in window_sizes.values()
            }
            expected_increases.append(
                (
                    instance,
                    time_at(now),
                    *[
                        sum(delta for _, _, delta in window)
                        for window in windows.values()
                    ],
                )
            )
            expected_means.append(
                (
                    instance,
                    time_at(now),
                    len(windows[300]),
                    mean(value for _, value, _ in windows[300]),
                )
            )
    assert_same_rows(
        collect_sorted_rows(
            series.trailing_increases(samples_df, window_sizes),
            "instance",
            "ts",
            *window_sizes,
        ),
        expected_increases,
    )
    assert_same_rows(
        collect_sorted_rows(
            series.trailing_mean(samples_df, 300),
            "instance",
            "ts",
            "samples",
            "average",
        ),
        expected_means,
    )


def test_trailing_mean_is_unaffected_by_spike_outside_window(spark):
    rows = [
        sample("m", 0, 1e30),
        *[sample("m", second, 0.25) for second in range(400, 700, 100)],
    ]
    averages = collect_sorted_rows(
        series.trailing_mean(table(spark, "metric_samples", rows), 300), "ts", "average"
    )
    assert [average for _, average in averages] == [1e30, 0.25, 0.25, 0.25]


def test_anomaly_baseline_uses_only_samples_before_cutoff(spark):
    rng = random.Random(3)
    rows = [sample("m", -n, rng.uniform(95, 105)) for n in range(1, 200)] + [
        sample("m", -500, 1e9)
    ]
    rows += [sample("m", n, rng.uniform(95, 105)) for n in range(200)]
    rows += [sample("m", 1000 + n, 300.0) for n in range(400)] + [
        sample("m", 2000, 1.0)
    ]
    rows += [sample("flat", n, 1.0 if n < 0 else 9.0) for n in range(-20, 2)]
    rows += [sample("young", n, float(n) if n < 0 else 999.0) for n in range(-9, 2)]
    anomalies_df = statistics.find_anomalies(
        table(spark, "metric_samples", rows), time_at()
    )
    assert collect_sorted_rows(anomalies_df, "metric", "ts") == [
        ("m", time_at(second)) for second in [*range(1000, 1400), 2000]
    ]


def test_cardinality_distinguishes_series_by_null_label_position(spark):
    rows = [
        sample("m", 0, None, component="x"),
        sample("m", 0, 1.0, dag_id="x"),
        sample("m", 86400, 1.0, dag_id="x"),
    ]
    estimates_df = statistics.estimate_cardinality(table(spark, "metric_samples", rows))
    assert [row[2:] for row in collect_sorted_rows(estimates_df)] == [
        (2, 2, 1),
        (1, 1, 1),
        (3, 2, 1),
    ]


def test_matches_any_deduplicates_metric_predicates(spark):
    name_selectors = [Selector("kept"), Selector("also")]
    label_selectors = [Selector(name, {"task_id": "t"}) for name in ("kept", "m")]
    predicate = series.matches_any(
        [*name_selectors, *label_selectors, Selector(RegexMatcher("x+"))] * 3
    )
    rows = [
        sample(name, 0, 1.0, task_id=task_id)
        for name in ("kept", "m", "xx", "other")
        for task_id in ("t", None)
    ]
    matched_rows = collect_sorted_rows(
        table(spark, "metric_samples", rows).filter(predicate), "metric", "task_id"
    )
    assert matched_rows == [
        ("kept", "t"),
        ("kept", None),
        ("m", "t"),
        ("xx", "t"),
        ("xx", None),
    ]
    assert str(predicate).count("kept") == 1
