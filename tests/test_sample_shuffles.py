"""Tests for the columns that metric samples shuffle, and for correct results on edge-case labels and rows."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from statistics import mean, median, stdev

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, time_at, collect_sorted_rows, sample, table
from tidemill.monitoring import series, statistics
from tidemill.scratch import IntermediateResults

# Synthetic labels that could collide when concatenated into a single string.
EDGE_CASE_LABELS = [
    None,
    "",
    "|",
    "a",
    "a|",
    "|a",
    "%",
    "%7C",
    "7C",
    "a%",
    "null",
    "é\n",
]


def iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def get_plan_node_column_types(df: DataFrame, node_name: str) -> list[list[str]]:
    """Return the column types of each physical plan node named ``node_name``."""
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan().initialPlan())
    return [
        [field.dataType().typeName() for field in node.schema().fields()]
        for node in nodes
        if node.nodeName() == node_name
    ]


def make_edge_case_samples() -> (
    tuple[list[dict], dict[tuple, list[tuple[float, float]]]]
):
    """Return edge-case samples around hour boundaries, and the expected clean points of each series.

    The samples include duplicates, null timestamps and non-finite values.
    """
    rng = random.Random(3)
    rows = []
    points_by_series = {}
    hours = (-500_000, 0, 1, 2, 24, 25, 60)
    seconds = [
        3600 * hour + offset
        for hour in hours
        for offset in (-300, -299.999999, -0.000001, 0, 120, 300)
    ]
    for dag_id, task_id in zip(EDGE_CASE_LABELS, reversed(EDGE_CASE_LABELS)):
        clean_points = [
            (second, float(rng.choice([-2, 0, 0, 5, 5, 9])))
            for second in sorted(rng.sample(seconds, 30))
        ]
        points_by_series["m", "north", "prod", "pod-0", None, dag_id, task_id] = (
            clean_points
        )
        raw_points = [
            (second, raw_value)
            for second, value in clean_points
            for raw_value in (value - 1, value, value, math.nan)
        ]
        rows += [
            sample("m", *point, dag_id=dag_id, task_id=task_id)
            for point in [*raw_points, (7, None), (8, math.inf)]
        ]
        rows.append(sample("m", 0, 99.0, dag_id=dag_id, task_id=task_id) | {"ts": None})
    rng.shuffle(rows)
    return rows, points_by_series


def trailing_window_values(
    points: list[tuple[float, float]], now: float, seconds: int
) -> list[float]:
    return [
        value
        for second, value in points
        if 0 <= (time_at(now) - time_at(second)).total_seconds() < seconds
    ]


def test_encoded_labels_are_unique_and_round_trip(spark):
    labels = itertools.product(EDGE_CASE_LABELS, repeat=3)
    samples = table(
        spark,
        "metric_samples",
        [sample(m, 0, 1.0, dag_id=d, task_id=t) for m, d, t in labels],
    )
    encoded_df = series.encode_labels(samples)
    assert encoded_df.distinct().count() == len(EDGE_CASE_LABELS) ** 3
    assert collect_sorted_rows(
        series.decode_labels(encoded_df), *samples.columns
    ) == collect_sorted_rows(samples)


def test_label_encoding_preserves_invalid_utf8_bytes(spark):
    # Synthetic, deliberately corrupted UTF-8.
    hex_labels = ["61FF", "C3", "EFBFBD", "FE", "FF"]
    samples = table(
        spark,
        "metric_samples",
        [sample("m", 0, 1.0, instance=hex_label) for hex_label in hex_labels],
    )
    encoded_df = series.encode_labels(
        samples.withColumn("instance", F.unhex("instance").cast("string"))
    )
    decoded_df = series.decode_labels(series.clean_samples(encoded_df))
    assert collect_sorted_rows(decoded_df.select(F.hex("instance"))) == [
        (hex_label,) for hex_label in hex_labels
    ]


def test_summarize_metrics_shuffles_labels_as_one_string_column(spark, monkeypatch):
    stored_dfs = []
    original_store = IntermediateResults.store
    monkeypatch.setattr(
        IntermediateResults,
        "store",
        lambda self, df: stored_dfs.append(df) or original_store(self, df),
    )
    statistics.summarize_metrics(
        table(spark, "metric_samples", [sample("m", 0, 1.0), sample("m", 1, 2.0)])
    )
    assert {
        types.count("string")
        for types in get_plan_node_column_types(stored_dfs[0], "Exchange")
    } == {1}


def test_summarize_metrics_deduplicates_by_series_and_timestamp(spark):
    rows, clean_values = [], []
    for index, (dag_id, task_id) in enumerate(
        itertools.product(EDGE_CASE_LABELS, repeat=2)
    ):
        values = [float(index), float(index), index - 0.5, None, math.nan, math.inf]
        rows += [
            sample("m", 0, value, dag_id=dag_id, task_id=task_id) for value in values
        ]
        clean_values.append(float(index))
    rows += [
        sample(metric, 0, value) | {"ts": None}
        for metric in EDGE_CASE_LABELS
        for value in (1.0, 2.0)
    ]
    rows.append(sample("never_finite", 0, math.nan))
    expected = [
        (
            "m",
            len(clean_values),
            mean(clean_values),
            median(clean_values),
            min(clean_values),
            max(clean_values),
            stdev(clean_values),
        )
    ]
    expected += [
        (metric, 1, 2.0, 2.0, 2.0, 2.0, 0.0)
        for metric in EDGE_CASE_LABELS
        if metric is not None
    ]
    assert_same_rows(
        collect_sorted_rows(
            statistics.summarize_metrics(table(spark, "metric_samples", rows))
        ),
        expected,
    )
    assert (
        collect_sorted_rows(
            statistics.summarize_metrics(table(spark, "metric_samples", []))
        )
        == []
    )


def test_short_trailing_mean_reuses_deduplication_shuffle_and_sort(spark):
    means = series.trailing_mean(
        table(spark, "metric_samples", [sample("m", 0, 1.0), sample("m", 1, 2.0)]), 300
    )
    assert [
        types.count("string") for types in get_plan_node_column_types(means, "Exchange")
    ] == [1]
    assert len(get_plan_node_column_types(means, "Sort")) == 2


@pytest.mark.parametrize("seconds", [300, 420, 3600, 86_400])
def test_trailing_mean_handles_edge_cases_across_hour_boundaries(
    spark, many_small_pieces, seconds
):
    rows, points_by_series = make_edge_case_samples()
    windows = [
        (key, now, trailing_window_values(points, now, seconds))
        for key, points in points_by_series.items()
        for now, _ in points
    ]
    means = series.trailing_mean(table(spark, "metric_samples", rows), seconds)
    assert means.columns == [*series.LABELS, "ts", "samples", "average"]
    assert_same_rows(
        collect_sorted_rows(means),
        [
            (*key, time_at(now), len(values), mean(values))
            for key, now, values in windows
        ],
    )
    for invalid_rows in ([], [row for row in rows if row["ts"] is None]):
        assert (
            collect_sorted_rows(
                series.trailing_mean(
                    table(spark, "metric_samples", invalid_rows), seconds
                )
            )
            == []
        )


def test_trailing_increases_handle_edge_cases_across_hour_boundaries(
    spark, many_small_pieces
):
    (rows, points_by_series), ranges, expected = (
        make_edge_case_samples(),
        {"minutes": 300, "hour": 3600, "day": 86_400},
        [],
    )
    for key, points in points_by_series.items():
        deltas = [
            (now, value if value < previous else value - previous)
            for (now, value), (_, previous) in zip(points, [points[0], *points])
        ]
        expected += [
            (
                *key,
                time_at(now),
                *[sum(trailing_window_values(deltas, now, r)) for r in ranges.values()],
            )
            for now, _ in points
        ]
    increases = series.trailing_increases(table(spark, "metric_samples", rows), ranges)
    assert increases.columns == [*series.LABELS, "ts", *ranges]
    assert_same_rows(collect_sorted_rows(increases), expected)
    for invalid_rows in ([], [row for row in rows if row["ts"] is None]):
        assert (
            collect_sorted_rows(
                series.trailing_increases(
                    table(spark, "metric_samples", invalid_rows), ranges
                )
            )
            == []
        )


def test_trailing_increases_shuffle_one_label_column_and_one_delta_column(spark):
    samples = table(spark, "metric_samples", [sample("m", 0, 1.0), sample("m", 1, 2.0)])
    exchange_types = get_plan_node_column_types(
        series.trailing_increases(
            samples, {"minutes": 300, "hour": 3600, "day": 86_400}
        ),
        "Exchange",
    )
    assert {types.count("string") for types in exchange_types} == {1}
    assert {
        types.count("double") for types in exchange_types if "timestamp" in types
    } == {1}
